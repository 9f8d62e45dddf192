"""Tests for toxicity scoring and training. All insults are synthetic and are not directed at anyone."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from martwright.llm import queries, toxicity, toxicity_training
from martwright.llm.lexicon import Lexicon, max_edit_distance
from martwright.sources.tables import read_table
from tests.comparison import assert_rows, collect_rows
from tests.llm.corpus import create_documents_df, generate_text, table


def edit_distance(source: str, target: str) -> int:
    row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, 1):
        prev_row, row = row, [i]
        for j, target_char in enumerate(target):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (source_char != target_char),
                )
            )
    return row[-1]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.from_regex(r"[abé]{1,11}\*?", fullmatch=True), max_size=12, unique=True
    ),
    st.lists(
        st.text("abéz", max_size=13) | st.text("ab", min_size=30, max_size=70),
        max_size=30,
    ),
)
def test_lexicon_matches_exactly_the_words_within_max_edit_distance(terms, words):
    def find_nearest_term(word):
        distances = [
            (
                (0 if word.startswith(term[:-1]) else 9)
                if term.endswith("*")
                else edit_distance(word, term)
            )
            for term in terms
        ]
        candidates = [
            (distance, i)
            for i, distance in enumerate(distances)
            if distance <= max_edit_distance(terms[i])
        ]
        return min(candidates, default=(0, -1))[::-1]

    words += [term[1:].rstrip("*") + "z" for term in terms]
    assert list(zip(*Lexicon(terms).match(words))) == list(
        map(find_nearest_term, words)
    )


TOXICITY_CASES = {
    None: False,
    "": False,
    " \n": False,
    "Take the trash out before the crash of the closer idiom.": False,
    "What a pathetic clown.": True,
    "You MORON!": True,
    "you stupiid id1ot": True,
    "**worthles** mor*n": True,
    'He shouted "you stupid idiot" and left.': False,
    "Er rief „you stupid idiot“ und ging.": False,
    'He said "hello" and then: you stupid idiot, "goodbye"': True,
    '"you stupid idiot, and the quote never closes': True,
    "The word idiot is older than the term moron.": False,
    f"idiot {generate_text(1, 300)} moron": False,
    f"{generate_text(2, 200_000)} stupid loser": True,
}


def test_scoring_uses_context_to_distinguish_abuse_from_quotation(spark):
    scored_df = create_documents_df(spark, TOXICITY_CASES).select(
        "text", toxicity.score_toxicity(F.col("text"), toxicity.ToxicityModel())
    )
    results = dict(collect_rows(scored_df))
    assert {
        text: result["score"] >= 0.5 for text, result in results.items()
    } == TOXICITY_CASES
    assert results[None] == results[""] and 0 < results[""]["score"] < 0.01
    assert results["you stupiid id1ot"]["terms"] == ["idiot", "stupid"]
    assert results['He shouted "you stupid idiot" and left.']["n_quoted"] == 2


def test_drop_toxic_preserves_clean_rows_and_all_columns(spark):
    rows = [(1, "fine"), (1, "fine"), (None, None), (2, "you idiot")]
    docs_df = table(spark, rows, "doc_id long, text string", clashing="score")
    assert_rows(
        toxicity.drop_toxic(docs_df, toxicity.ToxicityModel()),
        [(*row, "my score") for row in rows[:3]],
    )


def test_fit_learns_terms_and_stems_but_ignores_rare_words_from_duplicated_text(spark):
    suffixes = "abcdefghijklmnopqrst"
    toxic_texts = [
        f"{generate_text(n, 20)} zorbly {generate_text(-n, 20)} quaff{suffix * 3}"
        for n, suffix in enumerate(suffixes, 1)
    ]
    toxic_texts += [
        f"{generate_text('copied', 150)} zorbly zorbly innocent {i}" for i in range(20)
    ]
    clean_texts = [f"{generate_text(f'clean {i}', 40)} zorbla" for i in range(200)]
    labels = [
        (doc_id, int(doc_id < len(toxic_texts)))
        for doc_id in range(len(toxic_texts + clean_texts))
    ]
    labels += [(0, 0), (50, None), (51, 7), (None, 1), (9999, 1)]
    docs_df = create_documents_df(
        spark, [*toxic_texts, *clean_texts, None], clashing="toxic"
    )
    model = toxicity_training.fit(
        docs_df, table(spark, labels, "doc_id long, toxic int", clashing="text")
    )
    assert {
        "zorbly",
        "quaff*",
    } <= model.weights.keys() and "innocent" not in model.weights
    assert "zorbla" in model.harmless
    unseen_df = create_documents_df(
        spark, ["z0rbly and quaffing", "zorbla zorbla innocent innocent"]
    )
    assert collect_rows(toxicity.drop_toxic(unseen_df, model).select("doc_id")) == [
        (1,)
    ]


def test_recall_and_false_positive_rate_on_held_out_documents(spark, data_root):
    """Some corrupted documents keep a toxic label but lose their insults, so text alone cannot give perfect recall."""
    data_dir = str(data_root / "sf0.1")
    scores_df = queries.toxicity_scores(spark, data_dir).where("held_out")
    predictions_pdf = scores_df.join(
        read_table(spark, data_dir, "labels"), "doc_id"
    ).toPandas()
    assert predictions_pdf.query("toxic == 1 and quality == 1").predicted.mean() >= 0.99
    assert predictions_pdf.query("toxic == 1").predicted.mean() >= 0.9
    assert predictions_pdf.query("toxic == 0").predicted.mean() <= 0.01
