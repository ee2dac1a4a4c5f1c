-- Files, bytes and unknown ids per data release (repeated rows count once).
WITH active AS (
SELECT id, name, projectId, parentId, modifiedOn, currentVersion, dataFileSizeBytes, dataFileMD5Hex,
       dataFileConcreteType, dataFileBucket, dataFileKey
FROM file_view
WHERE type = 'file'
  AND projectId NOT IN ('syn1000000020', 'syn1000000021', 'syn1000000022', 'syn1000000023', 'syn1000000024')
), members AS (
  SELECT DISTINCT Data_Release, entityId FROM released_entities WHERE Data_Release IS NOT NULL
)
SELECT m.Data_Release,
       count(a.id) AS n_files,
       coalesce(sum(a.dataFileSizeBytes), 0) AS total_bytes,
       count(CASE WHEN m.entityId IS NOT NULL AND m.entityId NOT IN (SELECT id FROM file_view) THEN 1 END) AS n_unknown
FROM members AS m LEFT JOIN active AS a ON a.id = m.entityId
GROUP BY m.Data_Release
