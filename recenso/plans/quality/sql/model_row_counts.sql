-- uses: model_load
SELECT tabela, registros FROM model_load
