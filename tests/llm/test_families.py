"""Test representative selection for near-duplicate families. All test texts are synthetic."""

from collections import Counter

from cashtide.llm.families import (
    SIGNATURE_SCHEMA,
    replace_text_with_digest,
    select_representatives,
    sign,
)
from cashtide.llm.tables import stored
from cashtide.llm.tasks import with_text_columns
from cashtide.session import create_local_df
from tests.llm.corpora import replace_random_words, generate_text


def test_selects_one_representative_per_family_and_language(spark):
    base_text = generate_text(1, 300)
    passage = generate_text(2, 50)
    families = [
        [("xx", replace_random_words(base_text, n, 2)) for n in range(500)],
        [("xx", replace_random_words(passage, n, 2)) for n in range(500)],
        [("yy", base_text)] * 3,
        [(None, base_text)],
        [("xx", None)],
        *([("xx", f"{passage} {generate_text(10 + n, 400)}")] for n in range(200)),
    ]
    members = [(family, *row) for family, rows in enumerate(families) for row in rows]
    keyed_rows = [(key, *row) for key, row in enumerate(members)]
    docs = create_local_df(
        spark, keyed_rows, "key long, family int, lang string, text string"
    )
    representatives = select_representatives(
        stored(
            replace_text_with_digest(
                with_text_columns(docs, sign, SIGNATURE_SCHEMA), ["lang"]
            )
        ),
        ["lang"],
    ).collect()
    assert Counter(members[key][0] for (key,) in representatives) == Counter(
        range(len(families))
    )
