-- The inventory as stored.
SELECT id, name, type, projectId, parentId, createdOn, modifiedOn, createdBy, modifiedBy, currentVersion,
       dataFileHandleId, dataFileSizeBytes, dataFileMD5Hex, dataFileConcreteType, dataFileBucket, dataFileKey
FROM file_view
