-- Each file's serial line after its last colon: as written, trimmed of the model, and zero-padded to 20.
WITH l AS (SELECT path, string_split_regex(content, '\r?\n')[2] AS line FROM export_files),
r AS (SELECT path, regexp_extract(line, '[^:]*$') AS raw FROM l WHERE starts_with(line, 'Serial number'))
SELECT path, raw, trim(split_part(raw, '(', 1)) AS plain,
       CASE WHEN length(trim(split_part(raw, '(', 1))) < 20 THEN lpad(trim(split_part(raw, '(', 1)), 20, '0')
            ELSE trim(split_part(raw, '(', 1)) END AS padded
FROM r
