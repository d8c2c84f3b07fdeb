"""Reject poor and toxic documents by their words and by the record of their site.

Labelled documents teach which words, runs of symbols and shapes of text go with a poor
or toxic label, and a logistic regression weighs them. The weights add up to a document's
own evidence. Sites add what is
known of their other documents: the share of bad ones on a host is drawn towards the
share in all documents, and that of a path towards its host's, the more so the fewer
documents there are. How strongly follows from how much hosts and paths differ.
"""

from __future__ import annotations

import math
from collections import Counter
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import WORD_BYTES, join_small, map_batches, slices, store

#: Labelled documents that are learnt from; of more, a share chosen by a hash of their keys.
TRAINING_DOCUMENTS = 20_000
#: What a document can be rejected for.
FAULTS = ("poor", "toxic")
#: The odds of a feature must differ by so many standard errors, and by this much as a logarithm.
LEAST_SIGNIFICANCE, LEAST_DIFFERENCE = 3.0, 1.0
#: Steps and shrinkage of the regression.
STEPS, SHRINKAGE = 400, 1.0
#: Features whose counts a task keeps before it hands them over.
COUNTED = 100_000
_NO_SYMBOLS = bytes(b for b in range(256) if b >= 128 or chr(b).isalnum())
_CAPITALS = bytes(b for b in range(256) if not 65 <= b <= 90)


def features(text: str | None) -> set[bytes]:
    """Distinct words and symbol runs, with marks for length, capitals and repetition."""
    data = (text or "").encode()
    words = data.translate(WORD_BYTES).split()
    found = set(words)
    n = len(words)
    tenth = lambda part, whole: 10 * part // whole if whole else 0
    marks = (
        b" length %d" % n.bit_length(),
        b" capitals %d" % tenth(len(data.translate(None, _CAPITALS)), len(data)),
        b" distinct %d" % tenth(len(found), n),
        b" repeated %d" % tenth(sum(map(eq, words, words[1:])), n),
    )
    return found.union(data.translate(None, _NO_SYMBOLS).split(), marks)


def learn(documents: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text") -> dict[str, dict[bytes, float]]:
    """Weights of the features for each fault.

    The feature b"" stands for the logarithm of the fault's odds, b" base" for what every document gets.

    ``labels``: key, quality (0 is poor) and toxic (1 is toxic). Of contradicting labels
    the worse holds; a null teaches nothing. Without labels of both kinds, no document
    has the fault.
    """
    known = labels.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("_key")).agg(
        F.max(F.when(F.col("quality") == 0, 1).when(F.col("quality").isNotNull(), 0)).alias("_poor"),
        F.max(F.when(F.col("toxic") == 1, 1).when(F.col("toxic").isNotNull(), 0)).alias("_toxic"),
    )
    count = known.count()
    if count > TRAINING_DOCUMENTS:
        known = known.where(F.crc32(F.col("_key").cast("string").cast("binary")) < int(TRAINING_DOCUMENTS / count * (1 << 32)))
    labelled = documents.join(F.broadcast(known), F.col(key) == F.col("_key")).select(F.col(text).alias("text"), "_poor", "_toxic")
    labelled = store(labelled, "labelled")

    def rows_of(total: Counter) -> pa.RecordBatch:
        columns = [f for f, _ in total], [k for _, k in total], list(total.values())
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, ("binary", "int32", "int64"))], names=["feature", "kind", "n"])

    def counts(batches):
        total: Counter = Counter()
        for batch in (part for whole in batches for part in slices(whole)):
            for t, *faults in zip(*(batch.column(i).to_pylist() for i in range(3))):
                found = [*features(t), b""]
                for fault, bad in enumerate(faults):
                    if bad is not None:
                        total.update((f, 2 * fault + bad) for f in found)
            if len(total) > COUNTED:  # Spark adds up what a task hands over in parts
                yield rows_of(total)
                total.clear()
        yield rows_of(total)

    rows = labelled.mapInArrow(counts, "feature binary, kind int, n long").groupBy("feature")
    sums = rows.agg(*[F.coalesce(F.sum(F.when(F.col("kind") == k, F.col("n"))), F.lit(0)).alias(f"n{k}") for k in range(4)])
    sums = store(sums, "features")
    all_documents = next(iter(sums.where("feature = X''").collect()), None)
    weights: dict[str, dict[bytes, float]] = {}
    for i, fault in enumerate(FAULTS):
        good, bad = (all_documents[f"n{2 * i}"], all_documents[f"n{2 * i + 1}"]) if all_documents else (0, 0)
        if not good or not bad:
            weights[fault] = {b"": -20.0}
            continue
        a, b = F.col(f"n{2 * i + 1}") + 0.5, F.col(f"n{2 * i}") + 0.5
        differ = F.abs(F.log(a / (bad + 1)) - F.log(b / (good + 1)))
        telling = (differ >= LEAST_DIFFERENCE) & (differ >= LEAST_SIGNIFICANCE * F.sqrt(1 / a + 1 / b))
        # of TRAINING_DOCUMENTS documents, and each in several of them
        chosen = sorted(bytes(r["feature"]) for r in sums.where(telling & (F.col("feature") != F.lit(b""))).select("feature").collect())
        weights[fault] = _fit(labelled, f"_{fault}", chosen) | {b"": math.log(bad / good)}
    return weights


def _fit(labelled: DataFrame, label: str, chosen: list[bytes]) -> dict[bytes, float]:
    """Logistic regression on the features ``chosen``, of the labelled documents' marks only."""
    places = {f: i for i, f in enumerate(chosen)}

    def start():
        return lambda batch: [[sorted(places[f] for f in features(t) & places.keys()) for t in batch.column("text").to_pylist()]]

    rows = map_batches(labelled.where(F.col(label).isNotNull()).select("text", label), {"found": "array<int>"}, start, ["text"]).collect()
    bad = np.array([r[label] for r in rows], float)
    row = np.repeat(np.arange(len(rows)), [len(r["found"]) for r in rows])
    column = np.array([i for r in rows for i in r["found"]], int)
    weight, base = np.zeros(len(chosen)), math.log(bad.mean() / (1 - bad.mean()))
    first, second, odds = np.zeros(len(chosen) + 1), np.zeros(len(chosen) + 1), base
    for step in range(1, STEPS + 1):
        score = base + np.bincount(row, weight[column], len(rows))
        error = 1 / (1 + np.exp(-np.clip(score, -50, 50))) - bad
        slope = np.r_[np.bincount(column, error[row], len(chosen)) + SHRINKAGE * weight, error.sum()] / len(rows)
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope**2
        move = 0.1 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-9)
        weight, base = weight - move[:-1], base - move[-1]
    return dict(zip(chosen, weight.tolist())) | {b" base": base - odds}


def add_evidence(documents: DataFrame, weights: dict[str, dict[bytes, float]], text: str = "text") -> DataFrame:
    """Add the summed weights of each fault, without any prior odds, as columns named like ``_poor``."""

    def start():
        tables = [{f: w for f, w in weights[fault].items() if f} for fault in FAULTS]

        def compute(batch):
            rows = []
            for t in batch.column(text).to_pylist():
                found = features(t) | {b" base"}
                rows.append([sum(map(table.__getitem__, sorted(found & table.keys()))) for table in tables])
            return list(zip(*rows)) or [()] * len(FAULTS)

        return compute

    return map_batches(documents, {f"_{fault}": "double" for fault in FAULTS}, start)


def _logit(share: Column) -> Column:
    return F.log(share / (1 - share))


def _chance(evidence: Column, share: Column) -> Column:
    return 1 / (1 + F.exp(-(evidence + _logit(share))))


def _strength(groups: DataFrame, fault: str, above: Column) -> Column:
    """Documents that the prior share counts for, from how far the groups' shares spread around it beyond chance."""
    share = F.col(f"{fault}_n") / F.col("n")
    spread = F.avg((share - above) ** 2 - above * (1 - above) / F.col("n"))
    return F.greatest(F.lit(1.0), F.least(F.lit(1e6), F.avg(above * (1 - above)) / F.greatest(spread, F.lit(1e-9)) - 1)).alias(fault)


def site_shares(evidence: DataFrame, host: str, path: str, weights: dict[str, dict[bytes, float]]) -> DataFrame:
    """Expected share of each fault for every host and path (columns _host and _path, null being a value)."""
    overall = {f: 1 / (1 + math.exp(-weights[f][b""])) for f in FAULTS}
    expected = [F.sum(_chance(F.col(f"_{f}"), F.lit(overall[f]))).alias(f"{f}_n") for f in FAULTS]
    paths = evidence.groupBy(F.col(host).alias("_host"), F.col(path).alias("_path")).agg(F.count("*").alias("n"), *expected)
    paths = store(paths, "sites")  # the documents are read for this once
    hosts = paths.groupBy("_host").agg(F.sum("n").alias("n"), *[F.sum(f"{f}_n").alias(f"{f}_n") for f in FAULTS])

    def shrunk(groups: DataFrame, above: dict[str, Column]) -> dict[str, Column]:
        strength = groups.agg(*[_strength(groups, f, above[f]) for f in FAULTS]).first()
        return {f: (F.col(f"{f}_n") + (strength[f] or 1.0) * above[f]) / (F.col("n") + (strength[f] or 1.0)) for f in FAULTS}

    of_hosts = shrunk(hosts, {f: F.lit(overall[f]) for f in FAULTS})
    hosts = hosts.select(F.col("_host").alias("_of"), *[c.alias(f"{f}_host") for f, c in of_hosts.items()])
    paths = paths.join(hosts, F.col("_host").eqNullSafe(F.col("_of")))
    of_paths = shrunk(paths, {f: F.col(f"{f}_host") for f in FAULTS})
    return paths.select("_host", "_path", *[c.alias(f"{f}_site") for f, c in of_paths.items()])


def classify(
    documents: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", host: str = "source", path: str = "lang"
) -> DataFrame:
    """Add poor and toxic, the chances (0 to 1) that a document is, poor_site and toxic_site, the shares
    expected on its site, and rejected, if either chance is a half or more.

    Null and empty texts are judged by their site and the marks of an empty text. Columns of these
    names are replaced.
    """
    added = [*FAULTS, *(f"{f}_site" for f in FAULTS), "rejected"]
    documents = documents.select(*[F.col(f"`{c}`") for c in documents.columns if c.lower() not in added])
    weights = learn(documents, labels, key, text)
    evidence = add_evidence(documents, weights, text)
    sites = site_shares(add_evidence(documents.select(text, host, path), weights, text), host, path, weights)
    same = F.col(host).eqNullSafe(F.col("_host")) & F.col(path).eqNullSafe(F.col("_path"))
    joined = join_small(evidence, sites, same)
    joined = joined.withColumns({f: _chance(F.col(f"_{f}"), F.col(f"{f}_site")) for f in FAULTS})
    joined = joined.withColumn("rejected", F.greatest(*FAULTS) >= 0.5)
    return joined.drop("_host", "_path", *[f"_{f}" for f in FAULTS])


def quality_report(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Chances, site shares and decision for every document."""
    return classify(documents, labels).select("doc_id", *FAULTS, *(f"{f}_site" for f in FAULTS), "rejected")
