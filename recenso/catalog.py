"""Catalog of census source files, variables and the model tables built from them.

File, table and column names stay in Portuguese because downstream users depend on them.
"""

from dataclasses import dataclass

DEFAULT_MUNICIPALITY = "3106200"

# Unknown dimension members, used when the sub-district or neighbourhood is blank in the territory file.
UNKNOWN_REGIONAL = "SEM_REGIONAL"
UNKNOWN_REGIONAL_NAME = "Sem regional informada"
UNKNOWN_NEIGHBOURHOOD = "SEM_BAIRRO"
UNKNOWN_NEIGHBOURHOOD_NAME = "Sem bairro informado"

# Marks a value that the census office suppressed because it could identify someone.
SUPPRESSED_MARKER = "X"

PLAIN_CSV = "csv"
ZIPPED_CSV = "csv_zip"


@dataclass(frozen=True)
class Source:
    """A national source file, with its staging table and sector code column."""

    table: str
    file_name: str
    kind: str
    key: str = "cd_setor"


# The seven source files of the 2022 census, with their published file names.
TERRITORY = Source("stg_setores_br", "BR_setores_CD2022.csv", PLAIN_CSV)
DEMOGRAPHY = Source(
    "stg_demografia", "Agregados_por_setores_demografia_BR.csv", ZIPPED_CSV
)
DWELLINGS = Source(
    "stg_domicilio1",
    "Agregados_por_setores_caracteristicas_domicilio1_BR.csv",
    ZIPPED_CSV,
)
SERVICES = Source(
    "stg_domicilio2",
    "Agregados_por_setores_caracteristicas_domicilio2_BR.csv",
    ZIPPED_CSV,
    "setor",
)
RESIDENTS = Source(
    "stg_domicilio3",
    "Agregados_por_setores_caracteristicas_domicilio3_BR.csv",
    ZIPPED_CSV,
    "setor",
)
EARNINGS = Source(
    "stg_renda_responsavel",
    "Agregados_por_setores_renda_responsavel_BR.csv",
    ZIPPED_CSV,
)
LITERACY_SOURCE = Source(
    "stg_alfabetizacao", "Agregados_por_setores_alfabetizacao_BR.csv", ZIPPED_CSV
)

SOURCES = (
    TERRITORY,
    DEMOGRAPHY,
    DWELLINGS,
    SERVICES,
    RESIDENTS,
    EARNINGS,
    LITERACY_SOURCE,
)

# Territory file columns that the model reads, in addition to the sector code.
TERRITORY_FIELDS = (
    "situacao",
    "area_km2",
    "cd_uf",
    "nm_uf",
    "cd_mun",
    "nm_mun",
    "cd_subdist",
    "nm_subdist",
    "cd_bairro",
    "nm_bairro",
)


@dataclass(frozen=True)
class Variable:
    """Mapping from a coded source column to its name and type (bigint or double) in the model."""

    source: Source
    code: str
    name: str
    type: str = "bigint"


# Census variables included in the model.
DATA_DICTIONARY = (
    Variable(DEMOGRAPHY, "v01006", "pop_total"),
    Variable(DEMOGRAPHY, "v01007", "pop_masculina"),
    Variable(DEMOGRAPHY, "v01008", "pop_feminina"),
    Variable(DEMOGRAPHY, "v01031", "pop_0_4"),
    Variable(DEMOGRAPHY, "v01032", "pop_5_9"),
    Variable(DEMOGRAPHY, "v01033", "pop_10_14"),
    Variable(DEMOGRAPHY, "v01034", "pop_15_19"),
    Variable(DEMOGRAPHY, "v01035", "pop_20_24"),
    Variable(DEMOGRAPHY, "v01036", "pop_25_29"),
    Variable(DEMOGRAPHY, "v01037", "pop_30_39"),
    Variable(DEMOGRAPHY, "v01038", "pop_40_49"),
    Variable(DEMOGRAPHY, "v01039", "pop_50_59"),
    Variable(DEMOGRAPHY, "v01040", "pop_60_69"),
    Variable(DEMOGRAPHY, "v01041", "pop_70_mais"),
    Variable(EARNINGS, "v06001", "responsaveis_domicilio", "double"),
    Variable(EARNINGS, "v06002", "moradores_domicilios", "double"),
    Variable(EARNINGS, "v06003", "variancia_moradores", "double"),
    Variable(EARNINGS, "v06004", "renda_media_responsavel", "double"),
    Variable(EARNINGS, "v06005", "variancia_renda_responsavel", "double"),
    Variable(EARNINGS, "v06006", "renda_mediana_responsavel", "double"),
    Variable(DWELLINGS, "v00001", "domicilios_pp_ocupados"),
    Variable(SERVICES, "v00111", "agua_rede_geral"),
    Variable(SERVICES, "v00199", "agua_encanada_interna"),
    Variable(SERVICES, "v00201", "agua_nao_encanada"),
    Variable(SERVICES, "v00309", "esgoto_rede_geral"),
    Variable(SERVICES, "v00397", "lixo_coletado_servico"),
    Variable(SERVICES, "v00401", "lixo_terreno_baldio"),
    Variable(LITERACY_SOURCE, "v00900", "alf_15mais_sabe_ler"),
    Variable(LITERACY_SOURCE, "v00901", "alf_15mais_nao_sabe_ler"),
    Variable(LITERACY_SOURCE, "v00852", "alf_15_29_sabe_ler"),
    Variable(LITERACY_SOURCE, "v00853", "alf_15_29_nao_sabe_ler"),
    Variable(LITERACY_SOURCE, "v00854", "alf_30_59_sabe_ler"),
    Variable(LITERACY_SOURCE, "v00855", "alf_30_59_nao_sabe_ler"),
    Variable(LITERACY_SOURCE, "v00856", "alf_60mais_sabe_ler"),
    Variable(LITERACY_SOURCE, "v00857", "alf_60mais_nao_sabe_ler"),
)

# The measures that most jobs read: household heads, their mean income, and occupied households.
HOUSEHOLD_HEADS = "responsaveis_domicilio"
MEAN_INCOME = "renda_media_responsavel"
HOUSEHOLDS = "domicilios_pp_ocupados"

# Population age bands mapped to their lower bounds. The last band is open-ended.
AGE_BANDS = {
    "pop_0_4": 0,
    "pop_5_9": 5,
    "pop_10_14": 10,
    "pop_15_19": 15,
    "pop_20_24": 20,
    "pop_25_29": 25,
    "pop_30_39": 30,
    "pop_40_49": 40,
    "pop_50_59": 50,
    "pop_60_69": 60,
    "pop_70_mais": 70,
}
# Age bands used for literacy counts.
LITERACY_BANDS = ("15_29", "30_59", "60mais")

# Sum constraints per source. Each lists a total column, followed by the columns that must sum to it.
SUM_CONSTRAINTS = {
    DEMOGRAPHY: {
        "sex_total": ("pop_total", "pop_masculina", "pop_feminina"),
        "age_total": ("pop_total", *AGE_BANDS),
    },
    LITERACY_SOURCE: {
        "literate_total": tuple(
            f"alf_{band}_sabe_ler" for band in ("15mais", *LITERACY_BANDS)
        ),
        "illiterate_total": tuple(
            f"alf_{band}_nao_sabe_ler" for band in ("15mais", *LITERACY_BANDS)
        ),
    },
}


def get_source_variables(source: Source) -> list[Variable]:
    """Return the data dictionary variables for a source, in model order."""
    return [
        variable
        for variable in DATA_DICTIONARY
        if variable.source.table == source.table
    ]


def get_required_columns(source: Source) -> list[str]:
    """Return the source columns that the model requires, with the sector code first."""
    if source.table == TERRITORY.table:
        return [source.key, *TERRITORY_FIELDS]
    return [source.key, *(variable.code for variable in get_source_variables(source))]


@dataclass(frozen=True)
class Table:
    """A model table and its constraints.

    The first column is the primary key. The foreign key to `parent` has the same name as the
    parent's primary key. `check` is a SQL predicate that must not be false for any row.
    """

    name: str
    columns: tuple[tuple[str, str], ...]
    mandatory: tuple[str, ...] = ()
    parent: "Table | None" = None
    check: str = "true"
    sources: tuple[Source, ...] = (TERRITORY,)

    @property
    def key(self) -> str:
        return self.columns[0][0]

    @property
    def values(self) -> list[str]:
        """The names of the non-key columns."""
        return [name for name, _ in self.columns[1:]]

    @property
    def schema(self) -> str:
        return ", ".join(f"{name} {data_type}" for name, data_type in self.columns)


def _string_columns(*names: str) -> tuple[tuple[str, str], ...]:
    return tuple((name, "string") for name in names)


MUNICIPALITY = Table(
    "municipio",
    _string_columns("cd_municipio", "nm_municipio", "cd_uf", "nm_uf"),
    mandatory=("nm_municipio", "cd_uf", "nm_uf"),
)
REGIONAL = Table(
    "regional",
    _string_columns("cd_regional", "nm_regional", "cd_municipio"),
    mandatory=("nm_regional", "cd_municipio"),
    parent=MUNICIPALITY,
)
NEIGHBOURHOOD = Table(
    "bairro",
    _string_columns("id_bairro", "cd_bairro", "nm_bairro", "cd_regional"),
    mandatory=("nm_bairro", "cd_regional"),
    parent=REGIONAL,
)
SECTOR = Table(
    "setor_censitario",
    (*_string_columns("cd_setor", "id_bairro", "situacao"), ("area_km2", "double")),
    mandatory=("id_bairro",),
    parent=NEIGHBOURHOOD,
    check="area_km2 >= 0",
)


def _build_indicator_table(name: str, *sources: Source) -> Table:
    """Define a sector-level fact table. A sector must appear in the first source; the others are optional."""
    measures = [
        (variable.name, variable.type)
        for source in sources
        for variable in get_source_variables(source)
    ]
    return Table(
        name, (*_string_columns("cd_setor"), *measures), parent=SECTOR, sources=sources
    )


POPULATION = _build_indicator_table("indicador_populacao", DEMOGRAPHY)
INCOME = _build_indicator_table("indicador_renda", EARNINGS)
SANITATION = _build_indicator_table("indicador_saneamento", DWELLINGS, SERVICES)
LITERACY = _build_indicator_table("indicador_alfabetizacao", LITERACY_SOURCE)

DIMENSIONS = (MUNICIPALITY, REGIONAL, NEIGHBOURHOOD, SECTOR)
INDICATORS = (POPULATION, INCOME, SANITATION, LITERACY)
MODEL = DIMENSIONS + INDICATORS
