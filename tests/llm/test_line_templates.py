"""Test line deduplication against a brute-force enumeration of each line's templates."""

from __future__ import annotations

from collections import defaultdict
from itertools import combinations
from random import Random

import pyarrow as pa

from shoptrail.llm.line_templates import TemplateTree, drop_recurring_lines
from tests.llm.corpora import make_documents_df, generate_text, split_words


def plain_templates(line):
    tokens = [
        None if set(token) & set("0123456789@/\\=") else token
        for token in split_words(line)
    ]
    suffix_length = max(len(tokens) - 2, 0)
    templates = set()
    for wildcard_fields in (
        fields for count in range(3) for fields in combinations(range(5), count)
    ):
        wildcard_positions = {
            2 + i
            for field in wildcard_fields
            for i in range(suffix_length * field // 5, suffix_length * (field + 1) // 5)
        }
        template = tuple(
            None if i in wildcard_positions else token for i, token in enumerate(tokens)
        )
        if len(template) - template.count(None) >= max(
            len(tokens) / 2, 4 * bool(wildcard_fields)
        ):
            templates.add(template)
    return templates or {line}


def lines_with_frequent_templates(templates_by_line, min_count):
    line_ids_by_template = defaultdict(set)
    for line_id, templates in enumerate(templates_by_line):
        for template in templates:
            line_ids_by_template[template].add(line_id)
    return {
        line_id
        for line_ids in line_ids_by_template.values()
        if len(line_ids) >= min_count
        for line_id in line_ids
    }


def test_hashed_template_grouping_matches_brute_force():
    rng = Random(0)
    lines = [
        " ".join(rng.choices(["a", "b", "c", "4", "x7"], k=rng.randint(1, 13)))
        for _ in range(3000)
    ]
    template_hashes = [
        parsed[0]["templates"]
        for parsed in TemplateTree().parse(pa.array(lines)).to_pylist()
    ]
    for min_count in (2, 5):
        assert (
            set()
            != lines_with_frequent_templates(template_hashes, min_count)
            == lines_with_frequent_templates(map(plain_templates, lines), min_count)
        )


def test_drops_only_lines_with_recurring_templates(strained):
    def make_page(n):
        name, section = generate_text(n, 2).split()
        boilerplate = [
            f"Posted by {name} in the {section} section of this site",
            f"Page {n} of 90",
            generate_text(77, 60, 60),
        ]
        rare_lines = ["seen on four pages only"] * 2 if n < 4 else []
        return [
            boilerplate[0],
            generate_text(n),
            "",
            f"{n} {n + 1} 3",
            *rare_lines,
            *boilerplate[1:],
        ], boilerplate

    pages = [make_page(n) for n in (*range(5), 0, 0)]
    cleaned = drop_recurring_lines(
        make_documents_df(strained, ["\n".join(lines) for lines, _ in pages])
    ).orderBy("doc_id")
    rows = cleaned.collect()
    assert [row.text for row in rows] == [
        "\n".join(line for line in lines if line not in boilerplate)
        for lines, boilerplate in pages
    ]
    assert rows[4].dropped_lines == [0, 9, 10]


def test_keeps_shared_text_of_near_duplicates_in_first_document(spark):
    texts = [
        f"{generate_text(1)}\nown {generate_text(n, 3)}" for n in range(10, 16)
    ] + [generate_text(1), *[generate_text(2)] * 9, None, ""]
    cleaned = [
        row.text
        for row in drop_recurring_lines(make_documents_df(spark, texts))
        .orderBy("doc_id")
        .collect()
    ]
    assert cleaned == [
        texts[0],
        *(text.rpartition("\n")[2] for text in texts[1:6]),
        "",
        *texts[7:],
    ]


def test_keeps_infrequent_long_duplicate_line_only_in_first_document(strained):
    long_line_2x = generate_text(1, 51, 51)
    long_line_4x = generate_text(2, 150, 150)
    short_line = generate_text(3, 49, 49)
    numeric_line = " ".join(map(str, range(60)))
    pages = [
        [long_line_2x, long_line_4x, short_line],
        [long_line_2x, long_line_4x, short_line],
        [long_line_4x, numeric_line],
        [numeric_line, long_line_4x],
        [],
    ]
    texts = [
        "\n".join([*lines, generate_text(10 + n, 8), "share this page"])
        for n, lines in enumerate(pages)
    ]
    rows = (
        drop_recurring_lines(make_documents_df(strained, [*texts, texts[1]]))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.dropped_lines for row in rows] == [
        [4],
        [0, 1, 4],
        [0, 3],
        [0, 1, 3],
        [1],
        [0, 1, 4],
    ]


def test_keeps_long_line_once_with_duplicate_or_null_ids(spark):
    texts = [
        f"{generate_text(n // 2, 60, 60)}\n{generate_text(10 + n)}" for n in range(4)
    ]
    rows = drop_recurring_lines(
        make_documents_df(spark, texts, [7, 7, None, None])
    ).collect()
    for doc_id in (7, None):
        assert sorted(row.dropped_lines for row in rows if row.doc_id == doc_id) == [
            [],
            [0],
        ]


def test_rebuilds_document_with_many_dropped_lines(spark):
    texts = [f"share this\n{generate_text(n)}" for n in range(5)] + [
        "share this\nkept\n" * 50_000
    ]
    assert (
        drop_recurring_lines(make_documents_df(spark, texts))
        .where("doc_id = 5")
        .first()
        .text
        == "kept\n" * 50_000
    )
