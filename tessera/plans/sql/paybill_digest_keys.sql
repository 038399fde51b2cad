-- Per natural key: md5 hex, a pipe, then the key.
SELECT natural_key, md5(natural_key) || '|' || natural_key AS row_key FROM keys
