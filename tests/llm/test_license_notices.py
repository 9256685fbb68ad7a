"""Everyday licence notices, worded as project pages word them, and sentences that are none."""

from ratelake.llm.licenses import find_licenses

NOTICES = [
    ("MIT", "This project is licensed under the MIT License - see the LICENSE file for details."),
    ("MIT", "Distributed under the MIT license. See LICENSE.txt for more information."),
    ("MIT", "The library is free to use and available under the terms of the MIT license."),
    ("Apache-2.0", "All code in this repository is released under the Apache 2.0 license."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance."),
    ("GPL-3.0", "You may copy it; it is distributed under the terms of the GNU General Public License v3.0."),
    ("GPL-3.0", "The plugin is licensed under the GPLv3."),
    ("GPL-2.0", "This module is licensed under the GPLv2 or later."),
    ("GPL-2.0", "The theme is released under the GPL version 2."),
    ("BSD", "The package is licensed under the 3-clause BSD license."),
    ("BSD", "The sources are provided under the BSD license, with no warranty."),
    ("LGPL-3.0", "The solver is available under the GNU LGPL version 3 for all platforms."),
    ("LGPL-2.1", "This library is distributed under the LGPL v2.1, like the ones it builds on."),
    ("AGPL-3.0", "The server is licensed under the GNU Affero General Public License v3.0."),
    ("MPL-2.0", "Everything here is published under the Mozilla Public License 2.0."),
    ("CC-BY-4.0", "The text of this page is available under the CC BY 4.0 licence."),
    ("CC-BY-SA-4.0", "Photos are licensed under CC BY-SA 4.0 unless stated otherwise."),
    ("CC0-1.0", "The data set is released under CC0 1.0 and free for all uses."),
    ("ISC", "It is small, has no dependencies and is licensed under the ISC license."),
    ("Unlicense", "The script is released under the Unlicense, so do what you like."),
]
OTHERS = [
    "The driver was licensed under the laws of the state in which she lived.",
    "The film was distributed under the title of the novel and released under the old name abroad.",
    "Students of the institute met under the terms of the agreement, version 3 of which is available.",
    "", None, "MIT license", "licensed under the",
]


def test_everyday_notices_are_found_under_their_own_licence(spark):
    rows = [(i, f"Some words before it. {text} And some words after it.", "x") for i, (_, text) in enumerate(NOTICES)]
    rows += [(100 + i, text, "x") for i, text in enumerate(OTHERS)] + [(None, rows[0][1], "x"), rows[1]]
    long = " ".join(["plain words that name no licence at all"] * 30_000)
    rows.append((200, f"{long} {NOTICES[0][1]} {long}", "x"))
    found = find_licenses(spark.createDataFrame(rows, "doc_id long, text string, license string")).collect()
    by_doc = {}
    for row in found:
        by_doc.setdefault(row["doc_id"], []).append(row["license"])
    right = [i for i, (name, _) in enumerate(NOTICES) if set(by_doc.get(i, [])) == {name}]
    assert len(right) >= 0.9 * len(NOTICES), {i: by_doc.get(i) for i in range(len(NOTICES)) if i not in right}
    assert not any(i in by_doc for i in range(100, 100 + len(OTHERS)))
    assert by_doc[None] == by_doc[200] == ["MIT"] and len(by_doc[1]) == 2


def test_no_rows_from_an_empty_table(spark):
    assert find_licenses(spark.createDataFrame([], "doc_id long, text string")).collect() == []
