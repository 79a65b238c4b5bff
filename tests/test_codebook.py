"""Test codebook matching of free-text answers against a brute-force reference implementation."""

import re
import unicodedata
from collections import Counter, defaultdict
from functools import cache

import pytest

from tallylake.jobs.queries import gold_repair_answers
from tallylake.plans.queries import code_free_text_roles
from tallylake.questionnaire import SINGLE_CHOICE_QUESTIONS
from tests.support import is_blank, load_rows, rows_of


@cache
def edit_distance(a, b):
    previous = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        current = [i]
        for j, y in enumerate(b, 1):
            current.append(
                min(previous[j] + 1, current[-1] + 1, previous[j - 1] + (x != y))
            )
        previous = current
    return previous[-1]


def find_nearest_role(title, roles):
    distance, role = min(
        (edit_distance(title.strip(" ").lower(), role.lower()), role) for role in roles
    )
    return (role, distance) if distance <= 2 else (None, None)


def normalize_text(text):
    return (
        re.sub("[̀-ͯ]", "", unicodedata.normalize("NFD", text))
        .lower()
        .strip(" \t\n\v\f\r ")
    )


@pytest.fixture(scope="module")
def roles(data_dir):
    return {
        row["option_text"]
        for row in load_rows(data_dir, "answer_options")
        if row["question"] == "cargo"
    }


def test_free_text_roles_map_to_nearest_codebook_role(spark, data_dir, roles):
    title_counts = Counter(
        row["cargo"]
        for row in load_rows(data_dir, "responses")
        if not is_blank(row["cargo"])
    )
    expected = [
        (title, total, *find_nearest_role(title, roles))
        for title, total in title_counts.items()
    ]
    assert sorted(rows_of(code_free_text_roles(spark, data_dir))) == sorted(expected)


def test_repair_standardizes_spelling_and_preserves_all_rows(spark, data_dir, roles):
    canonical_options = defaultdict(dict)
    for option in load_rows(data_dir, "answer_options"):
        canonical_options[option["ano_pesquisa"], option["question"]][
            normalize_text(option["option_text"])
        ] = option["option_text"]

    def repair_answer(row, column):
        answer = row[column]
        if column not in SINGLE_CHOICE_QUESTIONS or is_blank(answer):
            return answer
        fuzzy_match = find_nearest_role(answer, roles)[0] if column == "cargo" else None
        return (
            canonical_options[row["ano_pesquisa"], column].get(normalize_text(answer))
            or fuzzy_match
            or answer
        )

    responses = load_rows(data_dir, "responses")
    expected = Counter(
        tuple(repair_answer(row, column) for column in row) for row in responses
    )
    assert expected != Counter(tuple(row.values()) for row in responses)
    assert Counter(rows_of(gold_repair_answers(spark, data_dir))) == expected
