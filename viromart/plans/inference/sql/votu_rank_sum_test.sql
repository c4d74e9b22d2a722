-- uses: detections
WITH tested AS (
    SELECT contig_id, count(*) AS detections FROM detections GROUP BY ALL HAVING count(*) >= 5
), ranked AS (
    SELECT t.contig_id, t.detections, s.cohort_type,
           rank() OVER (PARTITION BY t.contig_id ORDER BY rpkm NULLS FIRST) AS lowest_rank,
           count(*) OVER (PARTITION BY t.contig_id, rpkm) AS ties
    FROM tested t
    CROSS JOIN dim_samples s
    LEFT JOIN detections d ON d.contig_id = t.contig_id AND d.sample_id = s.sample_id
), scored AS (
    SELECT contig_id, detections, count(*)::DOUBLE AS n,
           count(*) FILTER (cohort_type = 'ND') AS cases,
           sum(lowest_rank + (ties - 1) / 2) FILTER (cohort_type = 'ND') - cases * (cases + 1) / 2
               AS u_nd,
           cases * (n - cases) / 12 * (n + 1 - sum(ties * ties - 1) / (n * (n - 1))) AS variance,
           if(variance > 1e-9, (u_nd - cases * (n - cases) / 2) / sqrt(variance), 0) AS z_score
    FROM ranked
    GROUP BY contig_id, detections
    HAVING cases > 0 AND cases < n
), tails AS (
    -- The normal tail, by its power series near 0 and by Laplace's continued fraction beyond.
    SELECT *, abs(z_score) AS z, sqrt(2 / pi()) * exp(-z * z / 2) AS density,
           if(z < 2,
              1 - density * z * list_reduce(range(60, 0, -1)::DOUBLE[],
                                            lambda total, k: 1 + total * z * z / (2 * k + 1), 1),
              density / list_reduce(range(200, 0, -1)::DOUBLE[], lambda below, k: z + k / below, 1)
           ) AS p_value
    FROM scored
)
SELECT contig_id, detections, u_nd, z_score, p_value,
       min(scaled) OVER (ORDER BY p_value DESC) AS q_value
FROM (SELECT *, p_value / cume_dist() OVER (ORDER BY p_value) AS scaled FROM tails)
