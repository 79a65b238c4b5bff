"""Edge-case rows for every table. All tokens, answers and malformed files are synthetic test data."""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tallylake.questionnaire import EDITION_NAMES
from tests.support import TABLES

BLANKS = [None, "", " ", "\t", " "]
EDGE_CASE_ANSWERS = {
    "id": [None, "", "  ", "shared", "shared", "shared", "Shared", "\U0001f600", "～"],
    "idade": [None, -1, 13, 14, 30, 100, 101],
    "genero": ["Masculino", "Feminino", "Feminino", "feminino", *BLANKS],
    "cor_raca_etnia": ["Parda", "INDIGENA ", *BLANKS],
    "estado": ["Ilha", "Ilha", *BLANKS],
    "regiao": ["Sul", "Norte", "Ultramar", *BLANKS],
    "nivel_ensino": ["Mestrado", "\nEnsino médio", *BLANKS],
    "cargo": [
        "Estatístico",
        " ESTATISTICO ",
        "Estatísitco",
        "Estatístico\U0001f600\U0001f600",
        "x" * 3_000,
        *BLANKS,
    ],
    "senioridade": ["Júnior", "Júnior", "Pleno", "Chefe", *BLANKS],
    "faixa_salarial": [
        "De R$ 16.001 a R$ 21.000 mensais",
        "De R$ 21.001 a R$ 27.000 mensais",
        "ACIMA DE R$ 35.000",
        "acima de tudo",
        "Acima de 0",
        "Até R$ 0",
        "Até R$ 900",
        "De 5 a 5",
        "1, 2 ou 3",
        *BLANKS,
    ],
    "modelo_trabalho": ["Remoto integral", "Nômade", *BLANKS],
    "uso_ia_generativa": [
        "Não utilizo",
        "não utilizo",
        "Não utilizo",
        "Assino um assistente ,\tcom dinheiro próprio, Assino um assistente, com dinheiro próprio",
        "com dinheiro próprio, Assino um assistente",
        *BLANKS,
    ],
    "linguagens_utilizadas": [
        "SQL,SQL, SQL ,",
        ",",
        "Nenhuma delas",
        "R,\n\v Go\t, java",
        "JavaScript",
        *BLANKS,
    ],
    "cloud_utilizada": [
        "Servidores próprios,sem nuvem",
        "sem nuvem",
        "Zefirum, , Zefirum",
        ", ,",
        *BLANKS,
    ],
    "ano_pesquisa": EDITION_NAMES,
}

LONG_CSV_TEXT = "0.a) Token,2.f) Cargo atual\r\n" + "".join(
    f't{i},"{"pasted, " * 15}\n\n""line"" {i % 7}"\r\n' + "\r\n" * (i % 3)
    for i in range(1_203)
)
EDGE_CASE_FILES = [
    ("2023", ""),
    ("2024", ""),
    ("2024", ""),
    ("2024", "﻿"),
    ("2024", "\n\r\n"),
    ("2023", "only in a header,idade\n"),
    (
        "2023",
        "﻿\"('a', 'Idade')\",\"('b', 'd'água')\",\"('c',)\",\"('d', \"\"id\"\", 'e')\"\r\n 031.9 ,x,y,7\r\n-0.5",
    ),
    (
        "2024",
        "\"('a', 'Idade')\",a,a,a_1,,?,Ano pesquisa,data ingestao silver\n1,2,3,4,5,6,1999,never,surplus\n,\n",
    ),
    ("2024", '\n\n1.a) Idade\n""\n \n+31\n31.\n2147483648\n"3\n"\n3e1\n\\\n'),
    (
        "2025_2026",
        "big,huge,flag,day,time,no day\n2147483648,9223372036854775808,TRUE,2024-02-29,2025-03-30 02:30:00,2023-02-29",
    ),
    (
        "2025_2026",
        "big,huge,flag,day,time,late\n-1,+1.50,false,,,2025-01-01 24:00:00\n",
    ),
    ("2024", LONG_CSV_TEXT),
    ("2024", LONG_CSV_TEXT),
    ("2025_2026", LONG_CSV_TEXT),
]

START = datetime(2025, 11, 1, 23, 0)
OFFSETS = [timedelta(minutes=minutes) for minutes in (0, 0, 30, 60, 120, 150, 180)] + [
    timedelta(minutes=90, seconds=1)
]
DELAYS = [
    timedelta(0),
    timedelta(seconds=-1),
    timedelta(hours=24),
    timedelta(hours=24, microseconds=1),
]


def write_edge_case_tables(source_dir: str, target_dir: Path) -> None:
    """Copy the tables to the target directory, appending a deterministic set of edge-case rows."""
    rng = random.Random(7)

    def sample_row(choices: dict[str, list]) -> dict:
        return {name: rng.choice(values) for name, values in choices.items()}

    def make_submission(submission_id: int) -> dict:
        submitted_at = START + rng.choice(OFFSETS)
        metadata_choices = {
            "submission_id": [submission_id],
            "change_kind": ["answer", "answer", "withdraw"],
            "submitted_at": [submitted_at, submitted_at, submitted_at, None],
            "received_at": [submitted_at + delay for delay in DELAYS],
            "device_id": [None, 1, 2, submission_id],
            "duration_s": [None, 0, 600],
        }
        return sample_row({**metadata_choices, **EDGE_CASE_ANSWERS})

    def make_silver_row(
        languages_col: str, flag_col: str, **extra_choices: list
    ) -> dict:
        common_choices = {
            "q_2_f_cargo_atual": [None, "", "a", "b"],
            "q_2_g_nivel": [None, "Pleno"],
            "q_0_a_token": EDGE_CASE_ANSWERS["id"],
        }
        return sample_row(
            {
                languages_col: EDGE_CASE_ANSWERS["linguagens_utilizadas"],
                flag_col: [None, 0, 1, 2],
                **common_choices,
                **extra_choices,
            }
        )

    responses = [sample_row(EDGE_CASE_ANSWERS) for _ in range(400)]
    panel_responses = [
        sample_row({**EDGE_CASE_ANSWERS, "id": [f"back{i}"], "ano_pesquisa": [edition]})
        for i in range(40)
        for edition in EDITION_NAMES
    ]
    submissions = [make_submission(submission_id) for submission_id in range(300)]
    ingestion_metadata = {"data_ingestao_silver": [START]}
    timestamps_2024 = [
        None,
        "01/02/2024 10:00:00",
        "1/2/2024 10:00:00",
        "30/02/2024 10:00:00",
        "01/03/2024 10:00:00 ",
    ]
    age_strings = [
        "031",
        " 31.5",
        "+7 ",
        "-2147483648.9",
        "2147483648",
        "3e1",
        "31\n",
        "\t31",
        "31 anos",
        "",
    ]
    edge_case_rows = {
        "responses": [
            *responses,
            *responses[:60],
            *panel_responses,
            *panel_responses[:30],
            {"ano_pesquisa": "2024"},
        ],
        "submissions": [*submissions, *submissions[:50], *[submissions[0]] * 200],
        "export_files": [
            {
                "file_id": file_id,
                "ano_pesquisa": edition,
                "file_name": f"{file_id}.csv",
                "arrived_at": START - timedelta(days=file_id // 3),
                "csv_text": text,
            }
            for file_id, (edition, text) in enumerate(EDGE_CASE_FILES)
        ],
        "silver_2023": [
            {
                "ano_pesquisa": "2023",
                "data_ingestao_silver": START,
                "comentario_livre": "?!",
            }
        ]
        * 2,
        "silver_2024": [
            make_silver_row(
                "q_4_d_linguagem_de_programacao_dia_a_dia",
                "q_4_d_1_sql",
                q_1_a_idade=[None, 31.9, -0.5, 3e9, float("nan"), float("inf")],
                q_0_b_enviado_em=timestamps_2024,
                ano_pesquisa=["2024"],
                **ingestion_metadata,
            )
            for _ in range(60)
        ],
        "silver_2025_2026": [
            make_silver_row(
                "q_4_c_linguagem_preferida",
                "q_4_c_4_java",
                q_1_a_idade=age_strings,
                q_0_b_enviado_em=[None, START, START, datetime(1960, 1, 1)],
                ano_pesquisa=["2025_2026"],
                **ingestion_metadata,
            )
            for _ in range(60)
        ],
    }
    for name in TABLES:
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        edge_case_table = pa.Table.from_pylist(
            edge_case_rows.get(name, []), table.schema
        )
        pq.write_table(
            pa.concat_tables([table, edge_case_table]), target_dir / f"{name}.parquet"
        )
