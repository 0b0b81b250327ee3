-- Link-feed quality per relationship type.
WITH known AS (SELECT DISTINCT identity_resolution_id FROM identity_records WHERE identity_resolution_id IS NOT NULL),
pairs AS (SELECT source_identity_resolution_id, target_identity_resolution_id, min(link_id) AS first_link
          FROM identity_links GROUP BY ALL)
SELECT l.relationship_type, CAST(count(*) AS BIGINT) AS links,
       CAST(count_if(l.target_identity_resolution_id IS NULL) AS BIGINT) AS null_targets,
       CAST(count_if(coalesce(l.target_identity_resolution_id = l.source_identity_resolution_id, false)) AS BIGINT) AS self_links,
       CAST(count_if(l.target_identity_resolution_id IS NOT NULL
                     AND l.target_identity_resolution_id NOT IN (SELECT identity_resolution_id FROM known)) AS BIGINT)
         AS dangling_targets,
       CAST(count_if(l.target_identity_resolution_id IS NOT NULL AND l.link_id > p.first_link) AS BIGINT) AS repeated_pair_links,
       CAST(count(DISTINCT l.source_identity_resolution_id) AS BIGINT) AS sources
FROM identity_links l
LEFT JOIN pairs p ON p.source_identity_resolution_id = l.source_identity_resolution_id
                 AND p.target_identity_resolution_id IS NOT DISTINCT FROM l.target_identity_resolution_id
GROUP BY l.relationship_type
