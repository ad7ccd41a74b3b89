-- uses: first_quarter_revisions as renda_revisoes, revised_vulnerability_index
SELECT * FROM revised_vulnerability_index
