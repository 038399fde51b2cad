-- Stored cells of the keys an incoming batch touches.
SELECT row_key, family, qualifier, value FROM resolved
WHERE row_key IN (SELECT row_key FROM contact_puts)
