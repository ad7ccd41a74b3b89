-- Each territory row that has a municipality, with the codes and names that the model settles on.
-- uses: territory_cells
SELECT
    nullif(cd_setor, '') AS cd_setor,
    min(cd_uf) OVER municipality AS cd_uf,
    min(nm_uf) OVER municipality AS nm_uf,
    cd_mun AS cd_municipio,
    min(nm_mun) OVER municipality AS nm_municipio,
    regional AS cd_regional,
    ifnull(min(nm_subdist) FILTER (nm_subdist <> '') OVER sub_district, 'Sem regional informada') AS nm_regional,
    concat(neighbourhood, '|', regional) AS id_bairro,
    neighbourhood AS cd_bairro,
    ifnull(min(nm_bairro) FILTER (nm_bairro <> '') OVER piece, 'Sem bairro informado') AS nm_bairro,
    situacao,
    nullif(area_km2, '') AS area_text,
    area
FROM (
    SELECT
        *,
        if(cd_subdist <> '', cd_subdist, 'SEM_REGIONAL') AS regional,
        if(cd_bairro <> '', cd_bairro, 'SEM_BAIRRO') AS neighbourhood
    FROM territory_cells
    WHERE cd_mun <> ''
)
WINDOW municipality AS (PARTITION BY cd_mun),
    sub_district AS (PARTITION BY cd_mun, regional),
    piece AS (PARTITION BY cd_mun, regional, neighbourhood)
