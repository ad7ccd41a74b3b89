-- The census's income rows, as upserts without a publication, and the revisions that can be applied to them.
-- uses: named_incomes, sector_profile
SELECT DISTINCT * EXCLUDE (source) REPLACE ('upsert' AS operacao)
FROM named_incomes SEMI JOIN (FROM sector_profile WHERE has_renda) USING (cd_setor)
WHERE source = 'stg_renda_responsavel'
UNION ALL
SELECT DISTINCT * EXCLUDE (source)
FROM named_incomes SEMI JOIN sector_profile USING (cd_setor)
WHERE publicado_em IS NOT NULL AND operacao IN ('upsert', 'delete')
