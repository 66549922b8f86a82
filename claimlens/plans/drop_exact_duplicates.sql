-- Distinct converted claim rows.
SELECT DISTINCT * FROM converted
