-- Outcome of each distinct incoming put against the stored table.
SELECT p.row_key, p.family, p.qualifier, p.value, p.batch, p.seq,
       CASE WHEN s.row_key IS NULL THEN 'added'
            WHEN (s.batch, s.seq) >= (p.batch, p.seq) THEN 'ignored'
            WHEN s.value <> p.value THEN 'replaced' ELSE 'same' END AS outcome,
       s.value AS old_value
FROM (SELECT DISTINCT row_key, family, qualifier, value, batch, seq FROM contact_puts) p
LEFT JOIN resolved s USING (row_key, family, qualifier)
