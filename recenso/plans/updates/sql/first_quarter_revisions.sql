SELECT * FROM renda_revisoes WHERE epoch_us(publicado_em) <= epoch_us(TIMESTAMP '2025-04-01 00:00:00')
