WITH scaled AS (
    SELECT *, (rpkm * 10000)::HUGEINT AS units FROM fact_votu_metrics
), totalled AS (
    SELECT *, sum(greatest(units, 0)) OVER (PARTITION BY sample_id) AS total FROM scaled
)
SELECT metric_id, sample_id, votu_id, tpm AS old_tpm,
       CASE WHEN rpkm > 0 THEN ((units * 100000000000 // total + 5) // 10)::BIGINT * 0.0001
            WHEN rpkm = 0 THEN 0 END::DECIMAL(14, 4) AS new_tpm
FROM totalled
