SELECT path, regexp_extract(path, '[^/]*$') AS file_name, size_bytes
FROM form_files WHERE starts_with(path, 'clean-form/')
