-- One flat row per natural key: the winning record's 48 fields as text.
SELECT * FROM text
