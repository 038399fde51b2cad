-- Resolved cells with their winning versions.
SELECT row_key, family, qualifier, value, batch, seq FROM resolved
