-- Chosen manifests of allowed centers, with the manifest's own version.
WITH candidates AS (
  SELECT id, projectId, parentId, modifiedOn FROM file_view
  WHERE type = 'file'
    AND projectId NOT IN ('syn1000000020', 'syn1000000021', 'syn1000000022', 'syn1000000023', 'syn1000000024')
    AND contains(name, 'synapse_storage_manifest')
), picks AS (
  SELECT parentId, max(id) AS manifest_id, max(projectId) AS projectId, max(modifiedOn) AS modifiedOn
  FROM candidates WHERE parentId IS NOT NULL GROUP BY parentId
)
SELECT p.manifest_id, p.parentId, p.projectId, pr.name AS center, fv.currentVersion AS version
FROM picks AS p
JOIN projects AS pr ON pr.projectId = p.projectId
JOIN file_view AS fv ON fv.id = p.manifest_id
WHERE pr.name IN (SELECT center_name FROM centers)
