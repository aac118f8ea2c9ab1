SELECT DISTINCT * FROM headlines WHERE date IS NOT NULL AND replace(text, ' ', '') <> ''
