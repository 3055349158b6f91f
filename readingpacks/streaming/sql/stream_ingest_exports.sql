-- uses: newest_exports
SELECT * EXCLUDE (contribution_id, responses) FROM newest_exports
