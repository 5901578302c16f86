"""Mix documents so that the tokens of each domain match target weights.

A document belongs to domains softly: a classifier fitted on labelled
documents gives it a posterior for each domain.  Every document then gets a
nonnegative rate (how often it is used).  The rates solve a least-squares
problem over the whole corpus: the expected tokens of each domain,
``sum(rate * tokens * posterior)``, should meet the target, and rates should
stay near one where the target doesn't say otherwise.  The solver is projected
gradient descent.  The gradient of a document depends only on its posteriors
and on one residual for each domain, so an iteration is one aggregation over
the corpus and hands a few numbers to the driver.

Texts that are null or empty have no tokens and the posterior of a text
without known words.  Documents that repeat are treated alike.  Labels that
are null or name no known class are left out, and an id labelled twice counts
with the greater label.  If fewer than two domains are labelled, posteriors
can't be learned, and every document gets the one domain and rate one.

A domain can also be left out as a whole.  Soft weights are no help there, as
pushing the last of a domain's mass to zero takes documents along that hardly
belong to it.  So a cut on the posterior decides, set where it is wrong for
the fewest of the labelled documents that the classifier wasn't fitted on.
What stays then counts as not of that domain, and the rates are fitted to it.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.llm import tables

#: Shares of the tokens for a general corpus.  A little toxic text stays, so that a model can tell it.
SHARES = {"good": 0.85, "poor": 0.13, "toxic": 0.02}

BREAKS = r"[^\p{L}\p{N}]+"


@dataclass(frozen=True)
class MixingPlan:
    """Targets and solver settings.

    ``weights`` are shares of the output's tokens by domain; domains without
    one keep their present proportions in what is left.  At most about
    ``labelled_documents`` labelled documents, chosen by a hash of their id,
    fit the classifier, which looks at the ``vocabulary`` most telling words: those whose
    presence depends on the domain more than chance would make any one of all
    words do.  Documents of the domain
    ``left_out`` get rate zero; one in ``held_out`` labelled documents then sets the cut.
    """

    weights: dict[str, float] = field(default_factory=lambda: {"toxic": 0.0})
    labelled_documents: int = 10_000
    vocabulary: int = 512
    pull: float = 1000.0
    tolerance: float = 1e-3
    iterations: int = 60
    left_out: str | None = None
    held_out: int = 4


def label_domains(labels: DataFrame) -> DataFrame:
    """One domain for each labelled document: toxic, else good or poor by quality."""
    known = labels.groupBy("doc_id").agg(F.max("quality").alias("quality"), F.max("toxic").alias("toxic"))
    domain = F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 1, "good").when(F.col("quality") == 0, "poor")
    return known.select("doc_id", domain.alias("domain")).where("doc_id is not null and domain is not null")


def _stems(text: Column) -> Column:
    """The words in lower case, cut to five letters so that inflected and compound forms meet.

    Few documents of a rare domain are labelled, and whole words are too rare
    among them: on labels that took no part, the cut finds more of such a domain.
    """
    words = F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), BREAKS), "")
    return F.transform(words, lambda w: F.left(w, F.lit(5)))


def _telling_words(labelled: DataFrame, plan: MixingPlan) -> list[str]:
    """The words whose presence depends most on the domain, by the likelihood-ratio chi-squared statistic.

    The best of w words without any such tie scores about 2 ln w, so a word
    needs more than that.  This holds for few labels as for many.
    """
    sizes = labelled.groupBy("domain").agg(F.count("*").alias("documents"))
    total = labelled.count()
    seen = labelled.select("domain", F.explode(F.array_distinct("words")).alias("word"))
    counts = seen.groupBy("word", "domain").agg(F.count("*").alias("n"))
    # sum(2 n ln(n / expected)) over domains, for n documents spread like the domains.
    by_word = counts.join(F.broadcast(sizes), "domain").groupBy("word").agg(
        F.sum("n").alias("n"), F.sum(F.col("n") * F.log(F.col("n") / F.col("documents"))).alias("fit"))
    scored = tables.stored(by_word.select("word", (2 * (F.col("fit") + F.col("n") * F.log(total / F.col("n")))).alias("score")), "word-scores")
    best = scored.where(F.col("score") > 2 * np.log(max(2, scored.count())))
    return [r["word"] for r in best.orderBy(F.desc("score"), "word").limit(plan.vocabulary).collect()]


def _cut(judged: DataFrame, number: int) -> float:
    """The posterior of a domain from which documents belong to it: wrong for the fewest, and of equals the nearest to a half."""
    own = F.col("_label") == number
    counts = judged.groupBy(F.floor(F.col("posteriors")[number] * 100).alias("step"), own.alias("own")).count().collect()
    wrong = lambda cut: sum(r["count"] for r in counts if (r["step"] >= cut) != r["own"])
    return min(range(1, 100), key=lambda cut: (wrong(cut), abs(cut - 50))) / 100


def domain_posteriors(docs: DataFrame, labelled_docs: DataFrame, labels: DataFrame, plan: MixingPlan,
                      text: str = "text") -> tuple[DataFrame, list[str], float]:
    """``docs`` with ``n_tokens`` and ``posteriors`` (an array in the order of the returned domains), and the cut for ``left_out``."""
    known = label_domains(labels)
    share = min(1.0, plan.labelled_documents / max(1, known.count()))
    sample = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    labelled = tables.stored(
        labelled_docs.select("doc_id", _stems(F.col(text)).alias("words")).join(F.broadcast(sample), "doc_id")
        .dropDuplicates(["words", "domain"]), "labelled-stems"
    )
    domains = [r["domain"] for r in labelled.select("domain").distinct().orderBy("domain").collect()]
    tokens = docs.withColumn("words", _stems(F.col(text))).withColumn("n_tokens", F.size("words").cast("long"))
    if len(domains) < 2:
        return tokens.withColumn("posteriors", F.array(F.lit(1.0))).drop("words"), domains or ["good"], 1.0
    held = F.pmod(F.xxhash64("doc_id", F.lit("held out")), F.lit(plan.held_out)) == 0
    cutting = plan.left_out in domains
    learned = labelled.where(~held) if cutting else labelled
    vocabulary = _telling_words(learned, plan)
    counter = CountVectorizerModel.from_vocabulary(vocabulary or ["-"], inputCol="words", outputCol="_features")
    number = F.array_position(F.array(*map(F.lit, domains)), F.col("domain")) - 1
    model = LogisticRegression(featuresCol="_features", labelCol="_label", probabilityCol="_posterior", rawPredictionCol="_raw",
                               predictionCol="_domain", family="multinomial", regParam=0.001, maxIter=50)
    fitted = model.fit(counter.transform(learned).withColumn("_label", number.cast("double")).select("_features", "_label"))
    fitted.setRawPredictionCol("").setPredictionCol("")

    def judge(texts: DataFrame) -> DataFrame:
        scored = fitted.transform(counter.transform(texts))
        return scored.withColumn("posteriors", vector_to_array("_posterior")).drop("words", "_features", "_posterior")

    cut = _cut(judge(labelled.where(held).withColumn("_label", number)), domains.index(plan.left_out)) if cutting else 1.0
    return judge(tokens), domains, cut


def _rate(push: list[float]) -> Column:
    """The nonnegative rate of a document, given how strongly each domain is pushed down."""
    move = sum((F.col("posteriors")[d] * p for d, p in enumerate(push)), F.lit(0.0))
    return F.greatest(F.lit(0.0), 1 - move)


def fit_rates(scored: DataFrame, domains: list[str], plan: MixingPlan) -> list[float]:
    """Projected gradient descent for the rates; returns the push on each domain.

    The objective is the token-weighted mean of ``(rate - 1)^2`` plus ``pull``
    times the squared residuals of the domains' shares.  Every gradient is a
    combination of a document's posteriors, so the sum of all steps is one
    number for each domain, and projecting it gives the document's rate.
    Steps are scaled by the curvature over the documents with a positive rate
    and halved while they overshoot.
    """
    count, weight = len(domains), F.col("n_tokens")
    posterior = [F.col("posteriors")[d] for d in range(count)]

    def totals(push: list[float]) -> tuple[np.ndarray, np.ndarray, float]:
        rate = _rate(push)
        used = F.when(rate > 0, weight).otherwise(0)
        pairs = [F.sum(used * a * b) for a in posterior for b in posterior]
        row = [float(x or 0) for x in scored.agg(F.sum(weight), *(F.sum(weight * rate * p) for p in posterior), *pairs).first()]
        total = row[0] or 1.0
        return np.array(row[1 : count + 1]) / total, np.array(row[count + 1 :]).reshape(count, count) / total, row[0]

    push = np.zeros(count)
    now, bend, total = totals(push.tolist())
    if not total or count < 2:
        return push.tolist()
    named = np.array([plan.weights.get(d, 0.0) for d in domains])
    free = np.array([d not in plan.weights for d in domains])
    # The output is as large as the domains that may stay are now; those without a weight share what is left.
    size = now[free | (named > 0)].sum()
    target = np.where(free, now / max(now[free].sum(), 1e-12) * max(0.0, 1 - named.sum()), named) * size
    before, gap = push, np.inf
    for _ in range(plan.iterations):
        slope = push - plan.pull * (now - target)
        if np.abs(slope).max() < plan.tolerance:
            break
        if np.abs(slope).max() > gap:
            push = (push + before) / 2
        else:
            before, gap = push, np.abs(slope).max()
            push = push - np.linalg.solve(np.eye(count) + plan.pull * bend, slope)
        now, bend, _ = totals(push.tolist())
    return push.tolist()


def mix_sources(docs: DataFrame, labelled_docs: DataFrame, labels: DataFrame, plan: MixingPlan = MixingPlan(), text: str = "text",
                keep: list[str] | None = None) -> DataFrame:
    """Add ``n_tokens``, ``domain_posteriors`` (by name), ``left_out`` and ``rate``; one row out for each row in."""
    own = {"n_tokens", "domain_posteriors", "left_out", "rate"}
    kept = [c for c in docs.columns if c not in own and (keep is None or c in keep)]
    renamed = docs.select(F.col(text).alias("_text"), *(F.col(c).alias(f"_{i}_kept") for i, c in enumerate(kept)))
    scored, domains, cut = domain_posteriors(renamed, labelled_docs.select("doc_id", F.col(text).alias("_text")), labels, plan, "_text")
    scored = tables.stored(scored.drop("_text"), "domain-posteriors")
    named = F.map_from_arrays(F.array(*map(F.lit, domains)), F.col("posteriors"))
    scored = scored.withColumn("domain_posteriors", named).withColumn("left_out", F.lit(False))
    if plan.left_out in domains and len(domains) > 1:
        gone = F.col("posteriors")[domains.index(plan.left_out)]
        rest = [F.lit(0.0) if d == plan.left_out else F.col("posteriors")[i] / (1 - gone) for i, d in enumerate(domains)]
        scored = scored.withColumn("left_out", gone >= cut)
        scored = scored.withColumn("posteriors", F.when(F.col("left_out"), F.col("posteriors")).otherwise(F.array(*rest)))
    push = fit_rates(scored.where("not left_out").select("n_tokens", "posteriors"), domains, plan)
    return scored.select(
        *(F.col(f"_{i}_kept").alias(c) for i, c in enumerate(kept)), "n_tokens", "domain_posteriors", "left_out",
        F.when(F.col("left_out"), 0.0).otherwise(_rate(push)).alias("rate"),
    )


def document_rates(spark: SparkSession, root: str) -> DataFrame:
    """How often to use every document so that each domain has its share of the corpus."""
    docs = tables.documents(spark, root)
    return mix_sources(docs, docs, tables.read_table(spark, root, "labels"), MixingPlan(weights=SHARES), keep=["doc_id"])
