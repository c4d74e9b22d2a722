-- All facts after the load, by name.
-- uses: named_facts, delivered_facts
SELECT sample_name, contig_id,
       coalesce(d.mean_depth, f.mean_depth) AS mean_depth,
       if(metric_id IS NULL, d.trimmed_mean_depth, f.trimmed_mean_depth) AS trimmed_mean_depth,
       if(metric_id IS NULL, d.covered_bases, f.covered_bases) AS covered_bases,
       coalesce(d.covered_fraction, f.covered_fraction) AS covered_fraction,
       if(metric_id IS NULL, d.coverage_variance, f.coverage_variance) AS coverage_variance,
       if(metric_id IS NULL, d.contig_length, f.contig_length) AS contig_length,
       coalesce(d.raw_read_count, f.raw_read_count) AS raw_read_count,
       if(metric_id IS NULL, d.reads_per_base, f.reads_per_base) AS reads_per_base,
       coalesce(d.rpkm, f.rpkm) AS rpkm,
       if(metric_id IS NULL, d.tpm, f.tpm) AS tpm,
       lines_applied
FROM named_facts f
FULL JOIN delivered_facts d USING (sample_name, contig_id)
