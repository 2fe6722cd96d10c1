SELECT * EXCLUDE (edition) FROM edition_values WHERE edition = 'all'
