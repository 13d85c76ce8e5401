"""Tests for benchmark contamination detection. All questions and names are synthetic."""

import random
import re
from unittest import mock

from sitedelta.llm import decontamination, queries
from sitedelta.llm.decontamination import (
    drop_contaminated,
    flag_contamination,
    unsearchable_items,
)
from tests.checks import assert_rows
from tests.llm.corpus import documents, prose, read_rows

QUESTION_TEMPLATE = (
    "{0} walks {2} {4} to the old harbour with {1}. After a rest, {5} carries a basket for another "
    "{3} {7} while {6} waits by the gate. How many {8} did {9} cover in total?"
)
BENCHMARK_QUESTION = QUESTION_TEMPLATE.format(
    "Tam", "Ilse", 3, 4, "miles", "Tam", "Ilse", "miles", "miles", "Tam"
)
SHORT_QUESTION = "Name the oldest known star chart"


def benchmark(spark, *items):
    return spark.createDataFrame(list(items), "item_id long, text string")


def test_flags_consistent_substitutions_but_not_inconsistent_ones(spark):
    passages = [
        BENCHMARK_QUESTION,
        BENCHMARK_QUESTION.upper().replace(".", " !\n"),
        QUESTION_TEMPLATE.format(
            "Oru", "Évi", "1,200.5", "ten", "km", "Oru", "Évi", "km", "km", "Oru"
        ),
        QUESTION_TEMPLATE.format(
            "Oru", "Évi", 5, 6, "km", "Pia", "Lev", "hours", "grams", "Kai"
        ),
        QUESTION_TEMPLATE.format(
            "Oru", "Évi", 5, 6, "km", "Évi", "Oru", "km", "km", "Oru"
        ),
        BENCHMARK_QUESTION[:45],
        BENCHMARK_QUESTION.replace("carries", "slowly carries"),
    ]
    texts = [
        f"😀 {prose(n, 40)} {text} {prose(-n, 40)}" for n, text in enumerate(passages)
    ]
    docs = documents(spark, list(enumerate(texts)))
    result = flag_contamination(docs, benchmark(spark, (7, BENCHMARK_QUESTION)))
    no_match = (False, None, None, None)
    assert_rows(
        result.select(
            "doc_id", "contaminated", "item_id", "coverage", "reparameterised"
        ),
        [
            (0, True, 7, 1.0, False),
            (1, True, 7, 1.0, False),
            (2, True, 7, 1.0, True),
            *[(n, *no_match) for n in (3, 4, 5)],
            (6, True, 7, 1.0, False),
        ],
    )
    rewritten = result.filter("doc_id = 2").first()
    assert texts[2][rewritten.start : rewritten.end] == passages[2].rstrip("?")


def test_lists_of_names_and_numbers_do_not_match_each_other(spark):
    benchmark_df = benchmark(spark, (1, "Ann 1 Bob 2 Cy 3 Di 4 Ed 5 Flo 6 Gus 7 Hal 8"))
    docs = documents(spark, [(1, "Ira 9 Jo 8 Kim 7 Lu 6 Mo 5 Nia 4 Oz 3 Pat 2")])
    assert not flag_contamination(docs, benchmark_df).first().contaminated


def test_edge_case_rows_and_items_are_matched_by_text_regardless_of_id(
    spark, rows, as_if_large
):
    items = [
        (4, BENCHMARK_QUESTION),
        (4, BENCHMARK_QUESTION),
        (3, BENCHMARK_QUESTION),
        (None, SHORT_QUESTION),
    ]
    items += [(5, None), (6, ""), (8, "?!")]
    leaks = [
        (None, BENCHMARK_QUESTION),
        (1003, f"so {SHORT_QUESTION}, then"),
        (9, BENCHMARK_QUESTION * 50),
        (9, BENCHMARK_QUESTION * 50),
    ]
    docs = documents(spark, rows + leaks[: len(rows)])
    benchmark_df = benchmark(spark, *items)
    expected = [(None, 2, 3), (1003, 1, None), (9, 2, 3), (9, 2, 3)][: len(rows)]
    expected += [(doc_id, 0, None) for doc_id, _ in rows]
    assert_rows(
        flag_contamination(docs, benchmark_df).select("doc_id", "n_items", "item_id"),
        expected,
    )
    assert_rows(drop_contaminated(docs, benchmark_df), documents(spark, rows).collect())
    assert_rows(unsearchable_items(benchmark_df), [(5,), (6,), (8,)])


def test_detects_short_items_and_scripts_without_spaces(spark):
    chinese = "小林有{}个苹果，他又从市场买了{}个苹果，请问他现在一共有多少个苹果？"
    benchmark_df = benchmark(
        spark, (1, chinese.format(3, 5)), (2, "Define entropy"), (3, "Why?")
    )
    cases = {
        f"下面是一道练习题{chinese.format(3, 5)}答案在最后": 1,
        chinese.format(12, 40): 1,
        "他又从市场买了一些蔬菜，然后回家做饭。": None,
        "Now define entropy, please.": 2,
        "Define enthalpy and entropy": None,
        "It fell.\n why ?\nNobody knows": 3,
        "Nobody knows why": None,
    }
    result = flag_contamination(documents(spark, list(enumerate(cases))), benchmark_df)
    assert_rows(result.select("doc_id", "item_id"), enumerate(cases.values()))


def test_shared_preamble_is_not_flagged_and_adds_no_candidate_pairs(spark):
    preamble = "Read the question with care and then choose the best of the answers given below"
    items = [(n, f"{preamble} {prose(n, 10 + n % 20)}") for n in range(2000)]
    rows = [(n, f"{prose(9000 + n, n % 9)}. {text}") for n, text in items]
    rows += [(2000 + n, f"{preamble} {prose(n, 1)} also{n}") for n in range(2000)]
    rows.append((4000, prose(40, 10)))
    with mock.patch.object(
        decontamination, "_leaks", wraps=decontamination._leaks
    ) as leaks_spy:
        result = flag_contamination(documents(spark, rows), benchmark(spark, *items))
    expected = [*((n, 1, n, 1.0) for n in range(2000)), (4000, 1, 40, 0.4)]
    assert_rows(
        result.dropna().select("doc_id", "n_items", "item_id", "coverage"), expected
    )
    pairs = (
        leaks_spy.call_args.args[0]
        .filter("key.doc_id < 2000")
        .select("key", "form")
        .distinct()
    )
    assert pairs.count() < 2 * 2400


def test_question_variants_share_one_template(spark):
    def make_variant(name, n):
        return QUESTION_TEMPLATE.format(
            name, "Ilse", n, 1, "km", name, "Ilse", "km", "km", name
        )

    benchmark_df = benchmark(
        spark, *((n, make_variant("Tam", n)) for n in range(2, 302))
    )
    docs = documents(spark, [(1, make_variant("Tam", 77)), (2, make_variant("Oru", 0))])
    result = flag_contamination(docs, benchmark_df).select(
        "n_items", "item_id", "reparameterised"
    )
    assert_rows(result, [(300, 77, False), (300, 2, True)])


def test_rewrite_detection_matches_regex_template_search(spark):
    rng = random.Random(8)
    values = {
        "P": ["Natalia", "Maria", "Mary Jane", "Jean-Luc", "Oru Ben Tal"],
        "N": ["3", "48", "1,200.5", "twenty-one", "two hundred"],
        "U": ["km", "miles", "hours", "grams"],
    }

    def make_template(seed):
        words = re.findall(r"\w+", prose(seed, rng.randint(16, 40)))
        for slot in ["P0", "P1", "P0", "N0", "N1 U0", "U0"][: len(words) // 6]:
            words[
                rng.choice([n for n, word in enumerate(words) if " " not in word])
            ] += f" {slot}"
        return " ".join(words)

    def fill_template(text):
        bindings = {
            f"{k}{n}": v for k in values for n, v in enumerate(rng.sample(values[k], 2))
        }
        return re.sub("[PNU][01]", lambda slot: bindings[slot[0]], text)

    def compile_template(text):
        def slot_to_regex(slot):
            if text.index(slot[0]) < slot.start():
                return f"(?P={slot[0]})"
            return f"(?P<{slot[0]}>{'|'.join(values[slot[0][0]])})"

        return re.compile(re.sub("[PNU][01]", slot_to_regex, text))

    templates = [make_template(seed) for seed in range(150)]
    patterns = [compile_template(text) for text in templates[:100]]
    rows = [
        (n, f"{prose(1000 + n, 20)} {fill_template(templates[n % 150])}.")
        for n in range(600)
    ]
    expected = [
        (n, any(pattern.search(text) for pattern in patterns)) for n, text in rows
    ]
    benchmark_df = benchmark(spark, *enumerate(map(fill_template, templates[:100])))
    result = flag_contamination(documents(spark, rows), benchmark_df)
    assert sum(is_contaminated for _, is_contaminated in expected) == 400
    assert_rows(result.select("doc_id", "contaminated"), expected)


def test_empty_benchmark_drops_no_documents(spark):
    assert (
        drop_contaminated(
            documents(spark, [(1, BENCHMARK_QUESTION)]), benchmark(spark)
        ).count()
        == 1
    )


def test_corpus_contamination_matches_ngram_overlap(spark, large_shop_dir):
    def extract_ngrams(text):
        words = re.findall(r"\w+", text.lower())
        return zip(*(words[offset:] for offset in range(13)))

    items = read_rows(large_shop_dir, "benchmark", "text")
    item_ngrams = {ngram for (text,) in items for ngram in extract_ngrams(text)}
    rows = read_rows(large_shop_dir, "documents", "doc_id", "text")
    expected = [
        (doc_id, not item_ngrams.isdisjoint(extract_ngrams(text)))
        for doc_id, text in rows
    ]
    result = queries.benchmark_contamination(spark, large_shop_dir)
    assert_rows(result.select("doc_id", "contaminated"), expected)
