-- The shop's ads without a stored image.
SELECT ad_id, image_url
FROM {{creative_catalog}}
WHERE image_url IS NOT NULL
    AND 'creatives/' || ad_id || '.jpg' NOT IN (SELECT file_path FROM stored_files WHERE size_bytes > 0)
