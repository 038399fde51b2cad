-- The existing key range of every natural key.
SELECT natural_key, region_id FROM regions
