"""Questionnaire metadata: the unified schema, questions and editions.

The jobs are driven by this metadata. To support a new edition, add an ``Edition`` here.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field

from pyspark.sql.types import IntegerType, StringType, StructField, StructType

EDITION = "ano_pesquisa"
LOAD_TIME = "data_ingestao_silver"
LANGUAGES = "linguagens_utilizadas"
CLOUDS = "cloud_utilizada"
AI_USE = "uso_ia_generativa"

SINGLE_CHOICE_QUESTIONS = (
    "genero",
    "cor_raca_etnia",
    "estado",
    "regiao",
    "nivel_ensino",
    "cargo",
    "senioridade",
    "faixa_salarial",
    "modelo_trabalho",
)
LIST_QUESTIONS = (AI_USE, LANGUAGES, CLOUDS)
QUESTIONS = SINGLE_CHOICE_QUESTIONS + LIST_QUESTIONS
QUESTIONS_IN_FORM_ORDER = (*SINGLE_CHOICE_QUESTIONS, LANGUAGES, CLOUDS, AI_USE)

GOLD_COLUMNS = ("id", "idade", *QUESTIONS, EDITION)
GOLD_SCHEMA = StructType(
    [
        StructField(name, IntegerType() if name == "idade" else StringType())
        for name in GOLD_COLUMNS
    ]
)
RESPONDENT_KEY = (EDITION, "id")

# Answer values exactly as they appear in the form.
WOMEN = "Feminino"
MEN = "Masculino"
MAIN_SENIORITY_LEVELS = ("Júnior", "Pleno", "Sênior", "Especialista/Staff+")
SENIORITY_LEVELS = ("Aprendiz", *MAIN_SENIORITY_LEVELS)
NO_LANGUAGE = "Nenhuma delas"

PLAUSIBLE_AGES = (14, 100)
LATEST_EDITION_PREFIX = "2025"
# Minimum group size for reporting rates and averages.
MIN_RESPONDENTS = 10


@dataclass(frozen=True)
class Edition:
    """A survey edition and the cleaned names of its source columns."""

    name: str
    columns: Mapping[str, str]
    """Maps each gold column to its source column. Questions the edition did not ask are omitted."""
    tuple_headers: bool = False
    """Whether the CSV headers are formatted as ``('code', 'label')``."""
    sent_at: str | None = None
    """Name of the submission timestamp column."""
    day_first_times: bool = False
    """Whether the submission timestamp is a string formatted as ``dd/MM/yyyy HH:mm:ss``."""
    language_flags: Mapping[str, str] = field(default_factory=dict)
    """Maps each language to its 0/1 indicator column, if it has one."""


# The cleaned CSV headers of each edition, oldest edition first.
EDITIONS = (
    Edition(
        name="2023",
        columns={
            "id": "id",
            "idade": "idade",
            "genero": "genero",
            "cor_raca_etnia": "cor_raca_etnia",
            "estado": "estado_onde_mora",
            "regiao": "regiao_onde_mora",
            "nivel_ensino": "nivel_de_ensino",
            "cargo": "cargo_atual",
            "senioridade": "nivel",
            "faixa_salarial": "faixa_salarial",
            "linguagens_utilizadas": "quais_das_linguagens_listadas_abaixo_voc_utiliza_no_trabalho",
            "cloud_utilizada": "dentre_as_op_es_listadas_qual_sua_cloud_preferida",
        },
        tuple_headers=True,
        sent_at="enviado_em",
        language_flags={
            "SQL": "usa_sql",
            "Python": "usa_python",
            "R": "usa_r",
            "Java": "usa_java",
        },
    ),
    Edition(
        name="2024",
        columns={
            "id": "0_a_token",
            "idade": "1_a_idade",
            "genero": "1_b_genero",
            "cor_raca_etnia": "1_c_cor_raca_etnia",
            "estado": "1_i_estado_onde_mora",
            "regiao": "1_i_2_regiao_onde_mora",
            "nivel_ensino": "1_l_nivel_de_ensino",
            "cargo": "2_f_cargo_atual",
            "senioridade": "2_g_nivel",
            "faixa_salarial": "2_h_faixa_salarial",
            "modelo_trabalho": "2_r_modelo_de_trabalho_atual",
            "uso_ia_generativa": "4_m_usa_chatgpt_ou_copilot_no_trabalho",
            "linguagens_utilizadas": "4_d_linguagem_de_programacao_dia_a_dia",
            "cloud_utilizada": "4_h_cloud_dia_a_dia",
        },
        sent_at="0_b_enviado_em",
        day_first_times=True,
        language_flags={
            "SQL": "4_d_1_sql",
            "Python": "4_d_2_python",
            "R": "4_d_3_r",
            "Java": "4_d_4_java",
        },
    ),
    Edition(
        name="2025_2026",
        columns={
            "id": "0_a_token",
            "idade": "1_a_idade",
            "genero": "1_b_genero",
            "cor_raca_etnia": "1_c_cor_raca_etnia",
            "estado": "1_i_estado_onde_mora",
            "regiao": "1_i_2_regiao_onde_mora",
            "nivel_ensino": "1_l_nivel_de_ensino",
            "cargo": "2_f_cargo_atual",
            "senioridade": "2_g_nivel",
            "faixa_salarial": "2_h_faixa_salarial",
            "modelo_trabalho": "2_q_modelo_de_trabalho_atual",
            "uso_ia_generativa": "4_j_usa_chatgpt_ou_copilot_no_trabalho",
            "linguagens_utilizadas": "4_c_linguagem_preferida",
            "cloud_utilizada": "4_e_cloud_dia_a_dia",
        },
        sent_at="0_b_enviado_em",
        language_flags={
            "SQL": "4_c_1_sql",
            "Python": "4_c_2_python",
            "R": "4_c_3_r",
            "Java": "4_c_4_java",
        },
    ),
)
EDITION_NAMES = tuple(edition.name for edition in EDITIONS)
# The first edition identifies respondents by form number; later editions use an invitation token.
TOKEN_EDITIONS = EDITIONS[1:]


def get_editions_by_name(
    names: Iterable[str], known_editions: Iterable[Edition] = EDITIONS
) -> tuple[Edition, ...]:
    """Look up editions by name, preserving the order of ``names``."""
    by_name = {edition.name: edition for edition in known_editions}
    try:
        return tuple(by_name[name] for name in names)
    except KeyError as error:
        raise ValueError(
            f"unknown edition {error}; known editions are {', '.join(by_name)}"
        ) from None
