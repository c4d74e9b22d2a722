WITH members AS (
    SELECT contig_id, contig_id AS member_id FROM dim_viral_taxonomy
    UNION
    SELECT contig_id, trim(entry, ' ')
    FROM dim_viral_taxonomy, unnest(string_split(cluster_members, ',')) AS entries(entry)
    WHERE trim(entry, ' ') <> ''
)
SELECT contig_id, member_id, contig_id = member_id AS is_representative,
       count(*) OVER (PARTITION BY contig_id) AS cluster_size,
       count(*) OVER (PARTITION BY member_id) AS votus_of_member
FROM members
