-- Resolved cells without versions.
SELECT row_key, family, qualifier, value FROM resolved
