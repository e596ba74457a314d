SELECT * REPLACE (if(verdict = 'ok' AND op <> 'D', body, NULL) AS body) FROM {{ checked_changes }} WHERE verdict = 'ok'
