-- The rows of cohort maxima that have any abundance, with their enrichment label.
-- uses: votu_maxima
SELECT *,
       CASE WHEN rpkm_nt = 0 THEN 'ND_exclusive'
            WHEN rpkm_nd = 0 THEN 'NT_exclusive'
            WHEN rpkm_nd / rpkm_nt >= 2 THEN 'ND_enriched'
            WHEN rpkm_nt / rpkm_nd >= 2 THEN 'NT_enriched'
            ELSE 'Shared' END AS enrichment_pattern
FROM votu_maxima
WHERE rpkm_nd + rpkm_nt > 0
