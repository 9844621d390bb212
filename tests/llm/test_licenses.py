"""Test license detection on notices worded differently from the training examples."""

from __future__ import annotations

from shoptrail.llm import queries
from shoptrail.llm.licenses import scan_licenses
from tests.llm.corpora import make_documents_df, generate_text
from tests.support import data_folder

NOTICES = {
    "This library is made available under the MIT License, see the file for details.": "MIT",
    "PERMISSION IS HEREBY GRANTED, free of charge, to any person obtaining a copy\nof this software and associated"
    ' documentation files (the "Software"), to deal\nin the Software without restriction, including': "MIT",
    '# Licensed under the Apache License,\n# Version 2.0 (the "License"); you may not use this file except': "Apache",
    "Copyright 2004 Some University. All rights reserved. Redistribution and use in source and binary forms, with"
    " or without modification, are permitted provided that the following conditions are met:": "BSD",
    "You may share our code under the GNU General Public License v2.": "GPL",
    "The codec is covered by the GNU Lesser General Public License.": "LGPL",
    "Our server is released under the GNU Affero General Public License.": "AGPL",
    "Photos are shared under CC BY 4.0.": "CC-BY",
    "Articles are published under a Creative Commons Attribution-ShareAlike 3.0 license.": "CC-BY-SA",
    "Slides: CC BY-NC 3.0": "CC-BY-NC",
    "© 2011 Made-up Press. All rights reserved.": "proprietary",
    "The author has dedicated this map to the public domain under CC0.": "public-domain",
    "Licensed under the Frobnitz Shared Source License.": "unknown",
    "My driving license expired while I was a student.": "none",
    "The Apache people have defended their rights for centuries.": "none",
}


def test_classifies_standalone_and_embedded_notices(spark):
    embedded_notices = [
        f"{generate_text(n)}.\n{generate_text(n + 99, 30, 30)} {text}\n\n{generate_text(n)}"
        for n, text in enumerate(NOTICES)
    ]
    texts = [*NOTICES, *embedded_notices]
    actual = [
        row.license
        for row in scan_licenses(make_documents_df(spark, texts))
        .orderBy("doc_id")
        .collect()
    ]
    assert actual == [*NOTICES.values()] * 2


def test_detects_notices_per_paragraph_without_python_udfs(spark):
    scanned = scan_licenses(
        make_documents_df(
            spark,
            ["Intro.\nReleased under the MIT License.\nData is under CC BY-SA 4.0."],
        )
    )
    notices = scanned.first().notices
    assert sorted((notice.paragraph, notice.family) for notice in notices) == [
        (1, "MIT"),
        (2, "CC-BY-SA"),
    ]
    assert all(
        0.5 <= notice.probability <= 1 and notice.template_share == 1
        for notice in notices
    )
    plan = scanned._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "InArrow" not in plan


def test_license_families_match_notices_in_sample_corpus(spark):
    family_by_keyword = {
        "apache": "Apache",
        "by-nc": "CC-BY-NC",
        "gnu": "GPL",
        "released": "MIT",
        "reserved": "proprietary",
    }
    data_dir = data_folder("sf0.01")
    texts = dict(
        queries.read_corpus_table(spark, data_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    expected = {
        doc_id: ",".join(
            family
            for keyword, family in family_by_keyword.items()
            if keyword in texts[doc_id].lower()
        )
        for doc_id in texts
    }
    assert (
        dict(
            queries.license_families(spark, data_dir)
            .select("doc_id", "families")
            .collect()
        )
        == expected
    )
