SELECT path, regexp_replace(regexp_extract(path, '[^/]*$'), '^(\.*[^.].*)\.[^.]*$', '\1') AS fid FROM form_files
  WHERE starts_with(path, 'clean-form/') AND contains(path, '.csv') AND NOT contains(path, '-repeat')
