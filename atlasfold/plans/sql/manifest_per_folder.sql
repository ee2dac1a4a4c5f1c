-- One manifest per folder: independent maxima of id, projectId and modifiedOn.
WITH candidates AS (
  SELECT id, projectId, parentId, modifiedOn FROM file_view
  WHERE type = 'file'
    AND projectId NOT IN ('syn1000000020', 'syn1000000021', 'syn1000000022', 'syn1000000023', 'syn1000000024')
    AND contains(name, 'synapse_storage_manifest')
), picks AS (
  SELECT parentId, max(id) AS manifest_id, max(projectId) AS projectId, max(modifiedOn) AS modifiedOn
  FROM candidates WHERE parentId IS NOT NULL GROUP BY parentId
)
SELECT parentId, manifest_id, projectId, modifiedOn FROM picks
