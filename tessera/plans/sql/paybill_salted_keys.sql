-- Per natural key: its salt and the salted key.
SELECT natural_key, salt, salt || ':' || natural_key AS row_key FROM salted
