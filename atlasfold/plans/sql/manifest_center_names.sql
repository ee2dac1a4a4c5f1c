-- Each folder's chosen manifest with its project name and whether that name is a center.
WITH candidates AS (
  SELECT id, projectId, parentId, modifiedOn FROM file_view
  WHERE type = 'file'
    AND projectId NOT IN ('syn1000000020', 'syn1000000021', 'syn1000000022', 'syn1000000023', 'syn1000000024')
    AND contains(name, 'synapse_storage_manifest')
), picks AS (
  SELECT parentId, max(id) AS manifest_id, max(projectId) AS projectId, max(modifiedOn) AS modifiedOn
  FROM candidates WHERE parentId IS NOT NULL GROUP BY parentId
)
SELECT p.manifest_id, p.parentId, p.projectId, pr.name AS project_name,
       coalesce(pr.name IN (SELECT center_name FROM centers), false) AS is_center
FROM picks AS p LEFT JOIN projects AS pr ON pr.projectId = p.projectId
