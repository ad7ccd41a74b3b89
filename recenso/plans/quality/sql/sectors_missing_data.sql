-- uses: municipal_profile
SELECT cd_setor, nm_bairro, nm_regional, replace(flag, 'has_', 'indicador_') AS indicador_sem_dados
FROM (UNPIVOT municipal_profile ON COLUMNS('^has_') INTO NAME flag VALUE present)
WHERE NOT present
