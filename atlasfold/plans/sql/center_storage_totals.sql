-- Files and bytes per allowed center and cloud scheme.
WITH active AS (
SELECT id, name, projectId, parentId, modifiedOn, currentVersion, dataFileSizeBytes, dataFileMD5Hex,
       dataFileConcreteType, dataFileBucket, dataFileKey
FROM file_view
WHERE type = 'file'
  AND projectId NOT IN ('syn1000000020', 'syn1000000021', 'syn1000000022', 'syn1000000023', 'syn1000000024')
), named AS (
  SELECT a.*, pr.name AS center,
         CASE WHEN contains(dataFileConcreteType, 'S3') THEN 's3'
              WHEN dataFileConcreteType IS NOT NULL THEN 'gs' END AS scheme0,
         dataFileConcreteType IS NOT NULL AND dataFileBucket IS NOT NULL AND dataFileKey IS NOT NULL AS has_path
  FROM active AS a JOIN projects AS pr ON pr.projectId = a.projectId
  WHERE pr.name IN (SELECT center_name FROM centers)
)
SELECT center, CASE WHEN has_path THEN scheme0 END AS scheme, count(*) AS n_files,
       coalesce(sum(dataFileSizeBytes), 0) AS total_bytes
FROM named GROUP BY 1, 2
