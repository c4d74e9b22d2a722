-- The well-covered facts with a positive abundance, and the detected RPKM of their sample.
-- uses: named_facts
SELECT *, sum(rpkm) OVER (PARTITION BY sample_id) AS sample_rpkm
FROM named_facts
WHERE covered_fraction >= 0.75 AND rpkm > 0
