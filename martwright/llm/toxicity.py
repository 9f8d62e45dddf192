"""Score texts for abuse: find the terms of a lexicon, however spelled, and weigh each by the words around it.

A hit starts at its term's weight and loses some for each edit. It counts for more where a reader is addressed, and
for little between quotation marks or next to a word that reports speech. A text's evidence is the largest sum of hits
in any window of words, so a long text neither dilutes one abusive passage nor piles up stray hits.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.llm.lexicon import MAX_EDITS, Lexicon
from martwright.llm.words import Ragged, WordEncoder, chunk_slices, split_words

# Common English insults and obscenities, as a start for a lexicon.
INSULTS = (
    "asshole",
    "bastard",
    "bitch",
    "bullshit",
    "clown",
    "cretin",
    "cunt",
    "degenerate",
    "dickhead",
    "dimwit",
    "disgusting",
    "douchebag",
    "dumb",
    "dumbass",
    "fuck*",
    "halfwit",
    "idiot",
    "imbecile",
    "jackass",
    "jerk",
    "loser",
    "lowlife",
    "moron",
    "motherfucker",
    "nitwit",
    "pathetic",
    "scum",
    "scumbag",
    "shithead",
    "slut",
    "stupid",
    "trash",
    "twat",
    "wanker",
    "whore",
    "worthless",
)
# Ordinary English words that lie within an edit or two of those.
FUZZY_MATCH_ALLOWLIST = (
    "banker",
    "batch",
    "birch",
    "blown",
    "botch",
    "bustard",
    "butch",
    "canker",
    "chore",
    "closer",
    "crown",
    "cretan",
    "denigrate",
    "digesting",
    "discussing",
    "disguising",
    "disputing",
    "distrusting",
    "ditch",
    "apathetic",
    "empathetic",
    "flown",
    "generate",
    "hanker",
    "hitch",
    "idiom",
    "itch",
    "laser",
    "loner",
    "looser",
    "lose",
    "loses",
    "lover",
    "lower",
    "maroon",
    "mormon",
    "boron",
    "morn",
    "pitch",
    "poser",
    "rash",
    "brash",
    "crash",
    "regenerate",
    "regenerated",
    "shore",
    "tanker",
    "thrash",
    "venerate",
    "walker",
    "wander",
    "where",
    "whole",
    "whorl",
    "whose",
    "witch",
    "wordless",
    "wore",
)
SECOND_PERSON_WORDS = ("you", "your", "yours", "yourself", "yourselves", "youre")
REPORTING_WORDS = (
    "called",
    "calling",
    "calls",
    "insult",
    "insults",
    "quote",
    "quoted",
    "said",
    "says",
    "shouted",
    "slur",
    "slurs",
    "term",
    "terms",
    "tweeted",
    "word",
    "words",
    "wrote",
    "yelled",
)

SCORE_FIELDS = (
    "score double, evidence double, n_hits long, n_quoted long, terms array<string>"
)

# What a word stands for in a coded text. The numbers from _FIRST_HIT on are a term and its edits.
_PLAIN, _OPENING, _CLOSING, _ADDRESSING, _REPORTING, _FIRST_HIT = range(6)
_OPENING_MARK, _CLOSING_MARK = "\x02", "\x03"


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon and the way its hits add up. The defaults work for English; ``toxicity_training`` learns better ones.

    ``score`` is the logistic function of ``intercept + slope * evidence``. By default one plain hit stays below a half,
    while two of them, or one that addresses the reader, pass it.
    """

    weights: Mapping[str, float] = field(
        default_factory=lambda: dict.fromkeys(INSULTS, 1.0)
    )
    harmless: frozenset[str] = frozenset(FUZZY_MATCH_ALLOWLIST)
    intercept: float = -5.0
    slope: float = 4.0
    edit_factor: float = 0.7
    quoted_factor: float = 0.1
    reported_factor: float = 0.5
    addressed_factor: float = 2.0
    cue_window: int = 4
    quote_window: int = 40
    evidence_window: int = 200


def normalize_tokens(tokens: pa.Array) -> tuple[pa.Array, Ragged]:
    """Take tokens apart into lower-case words and marks that open or close a quotation, as ``split_words`` does."""
    marked = pc.utf8_lower(tokens)
    is_mixed = pc.invert(pc.utf8_is_alpha(marked))
    mixed = marked.filter(is_mixed)
    for pattern, replacement in (
        (r"""^[^\pL\pN]*["“„«'‘]([\pL\pN@$*]|$)""", rf"{_OPENING_MARK} \1"),
        (r"""["”“»'’][^\pL\pN]*$""", f" {_CLOSING_MARK}"),
        (rf"(?:^|\**[^\pL\pM\pN@$*{_OPENING_MARK}{_CLOSING_MARK}]+)\**|\*+$", " "),
    ):
        mixed = pc.replace_substring_regex(mixed, pattern, replacement)
    return split_words(pc.replace_with_mask(marked, is_mixed, mixed))


class _Scorer:
    """Scores the texts of one task."""

    def __init__(self, model: ToxicityModel):
        self._model = model
        self._terms = pa.array(list(model.weights), pa.string())
        self._weights = np.array(list(model.weights.values()), float)
        self._lexicon = Lexicon(list(model.weights))
        self._code = WordEncoder(self._symbols)

    def _symbols(self, tokens: pa.Array) -> pa.ListArray:
        vocabulary, words = normalize_tokens(tokens)
        terms, edits = self._lexicon.match(vocabulary.to_numpy(zero_copy_only=False))
        symbols = np.where(
            terms < 0, _PLAIN, _FIRST_HIT + terms * (MAX_EDITS + 1) + edits
        ).astype(np.int32)
        for symbol, spellings in (
            (_PLAIN, self._model.harmless),
            (_OPENING, [_OPENING_MARK]),
            (_CLOSING, [_CLOSING_MARK]),
            (_ADDRESSING, SECOND_PERSON_WORDS),
            (_REPORTING, REPORTING_WORDS),
        ):
            is_listed = pc.is_in(vocabulary, pa.array(list(spellings), vocabulary.type))
            symbols[is_listed.to_numpy(zero_copy_only=False)] = symbol
        return Ragged(symbols[words.values], words.bounds).to_arrow()

    def __call__(self, texts: pa.Array) -> pa.StructArray:
        model = self._model
        symbols, bounds = self._code(texts)
        hits = np.flatnonzero(symbols >= _FIRST_HIT)
        text_of_hit = np.searchsorted(bounds, hits, "right") - 1
        terms, edits = np.divmod(symbols[hits] - _FIRST_HIT, MAX_EDITS + 1)

        def near_hits(
            places: np.ndarray, before: int, after: int
        ) -> tuple[np.ndarray, np.ndarray]:
            """For each hit, the range of the sorted ``places`` that lie in its window and in its text."""
            start = np.maximum(hits - before, bounds[text_of_hit])
            end = np.minimum(hits + after + 1, bounds[text_of_hit + 1])
            return np.searchsorted(places, start), np.searchsorted(places, end)

        marks = np.flatnonzero((symbols == _OPENING) | (symbols == _CLOSING))
        kinds = np.append(symbols[marks], _PLAIN)
        following = np.searchsorted(marks, hits)
        first, end = near_hits(marks, model.quote_window, model.quote_window)
        is_quoted = (first < following) & (following < end)
        is_quoted &= (kinds[following - 1] == _OPENING) & (kinds[following] == _CLOSING)
        is_addressed, is_reported = (
            np.less(
                *near_hits(
                    np.flatnonzero(symbols == cue), model.cue_window, model.cue_window
                )
            )
            for cue in (_ADDRESSING, _REPORTING)
        )
        context = np.where(is_addressed, model.addressed_factor, 1) * np.where(
            is_reported, model.reported_factor, 1
        )
        strengths = (
            self._weights[terms]
            * model.edit_factor**edits
            * np.where(is_quoted, model.quoted_factor, context)
        )

        # Whole thousandths add up exactly, so a text's score does not depend on the texts before it in the chunk.
        running = np.cumulative_sum(
            np.rint(strengths * 1000).astype(np.int64), include_initial=True
        )
        first, end = near_hits(hits, 0, model.evidence_window - 1)
        evidence = np.zeros(len(texts))
        np.maximum.at(evidence, text_of_hit, (running[end] - running[first]) / 1000)

        found = Ragged(terms, np.searchsorted(hits, bounds))
        named = found.distinct()
        return pa.record_batch(
            {
                "score": (1 + np.tanh((model.intercept + model.slope * evidence) / 2))
                / 2,
                "evidence": evidence,
                "n_hits": found.sizes,
                "n_quoted": found.sums(is_quoted),
                "terms": Ragged(
                    self._terms.take(named.values), named.bounds
                ).to_arrow(),
            }
        ).to_struct_array()


def score_toxicity(text: Column, model: ToxicityModel) -> Column:
    """A struct of ``score`` (0 to 1), ``evidence``, ``n_hits``, ``n_quoted`` and the distinct ``terms`` found.

    The whole text counts, and nothing else. A null or empty text has no evidence and so the lowest score. Bytes that
    are no UTF-8 part words, as punctuation does.
    """

    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scorer = _Scorer(model)
        for texts in batches:
            yield pa.concat_arrays(
                [scorer(texts[rows]) for rows in chunk_slices(texts)]
            )

    return F.arrow_udf(score, SCORE_FIELDS)(F.make_valid_utf8(text))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """The rows of ``docs``, unchanged, whose ``text`` scores below the threshold."""
    return docs.where(score_toxicity(F.col("text"), model)["score"] < threshold)
