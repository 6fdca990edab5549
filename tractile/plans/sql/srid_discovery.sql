SELECT path[:-13] AS dataset,
    try_cast(regexp_extract(array_to_string(regexp_extract_all(decode(content),
        '(?s)<gmd:referenceSystemIdentifier.*?</gmd:referenceSystemIdentifier'), ' '),
        'EPSG::(\d+)', 1) AS INT) AS srid,
    CASE WHEN srid IS NULL THEN 'unknown' WHEN srid = 4326 THEN 'keep'
        WHEN srid = 4269 THEN 'reproject' ELSE 'unsupported' END AS treatment
FROM boundary_files
WHERE suffix(path, '.shp.iso.xml')
