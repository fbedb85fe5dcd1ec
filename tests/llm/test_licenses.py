"""License notices: altered ones are found, recurring words are not taken for one."""

from lakeshore.llm.licenses import NOTICES, find_licenses
from tests.llm.samples import documents

BSD = NOTICES[3][1].split()


def test_notices_are_found_in_order(spark):
    rows = {
        "Ratings: 4.0, 4.0, 4.0, 4.0, 4.0, 4.0": ("", 1 / 5),
        "4.0 by 4, cc by, under cc, licensed under": ("", 1 / 5),
        "It is licensed under CC BY 4.0.": ("cc-by", 1),
        "Licensed under under CC BY 4.0, rated 4.0, 4.0": ("cc-by", 1),
        " ".join(BSD): ("bsd", 1),
        " ".join([*BSD[:5], "x", "y", "z", *BSD[5:12], "x", "y", "z", *BSD[12:]]): ("bsd", 18 / 20),
        " ".join(BSD[:12] + BSD[13:]): ("bsd", 18 / 20),
        "": ("", 0),
    }
    found = {r.doc_id: (r.labels, r.score) for r in find_licenses(documents(spark, list(rows))).collect()}
    assert found == dict(enumerate(rows.values()))
