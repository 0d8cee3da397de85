-- The download queue once the whole listing has arrived.
SELECT name AS file_name FROM source_listing WHERE type = 'file' AND ends_with(name, '.json')
EXCEPT
SELECT file_name FROM processed_files
