-- Folders whose chosen manifest is not the most recently modified candidate.
WITH candidates AS (
  SELECT id, projectId, parentId, modifiedOn FROM file_view
  WHERE type = 'file'
    AND projectId NOT IN ('syn1000000020', 'syn1000000021', 'syn1000000022', 'syn1000000023', 'syn1000000024')
    AND contains(name, 'synapse_storage_manifest')
), picks AS (
  SELECT parentId, max(id) AS manifest_id, max(projectId) AS projectId, max(modifiedOn) AS modifiedOn
  FROM candidates WHERE parentId IS NOT NULL GROUP BY parentId
), newest AS (
  SELECT parentId, id, modifiedOn FROM candidates WHERE parentId IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY parentId ORDER BY modifiedOn DESC, id DESC) = 1
)
SELECT p.parentId, p.manifest_id, c.modifiedOn AS picked_modified_on,
       n.id AS newest_id, n.modifiedOn AS newest_modified_on
FROM picks AS p
JOIN candidates AS c ON c.id = p.manifest_id
JOIN newest AS n ON n.parentId = p.parentId
WHERE p.manifest_id <> n.id
