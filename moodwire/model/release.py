"""Model promotion: decide whether a retrained model may replace the one whose scores are stored."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, lit, posexplode

from moodwire.functions.analyzer import Analyzer
from moodwire.functions.sentiment import p_positive
from moodwire.functions.text import stripped
from moodwire.model.classifier import SentimentModel
from moodwire.model.training import train
from moodwire.operators.evaluation import roc_auc
from moodwire.operators.joins import salted_join

# Maximum drop in ROC AUC, compared with the stored scores, that still allows promotion.
AUC_TOLERANCE = 0.03


@dataclass(frozen=True)
class Candidate:
    """A candidate model and its evaluation. AUCs are ``None`` unless both labels are present."""

    model: SentimentModel
    stored_auc: float | None
    candidate_auc: float | None
    promoted: bool

    def verdict(self) -> dict[str, Column]:
        """Return both AUCs and the promotion decision as literal columns."""
        return {
            "stored_auc": lit(self.stored_auc).cast("double"),
            "candidate_auc": lit(self.candidate_auc).cast("double"),
            "promoted": lit(self.promoted),
        }


def train_candidate(
    eval_df: DataFrame,
    examples: DataFrame,
    analyzer: Analyzer,
    tolerance: float = AUC_TOLERANCE,
) -> Candidate:
    """Train with the titles in ``eval_df`` held out, then compare stored and candidate AUC on them."""
    titles = eval_df.select(stripped("title").alias("title_key")).distinct()
    keyed = examples.withColumn("title_key", stripped("text"))
    model = train(salted_join(keyed, titles, "title_key", "left_anti"), analyzer)

    stacked_scores = posexplode(array("p_positive", p_positive())).alias(
        "is_candidate", "p_positive"
    )
    scores = model.score(eval_df).select("label", stacked_scores)
    aucs = dict(
        roc_auc(scores, ["is_candidate"]).select("is_candidate", "auc").collect()
    )
    stored_auc = aucs.get(0)
    candidate_auc = aucs.get(1)
    promoted = stored_auc is not None and candidate_auc >= stored_auc - tolerance
    return Candidate(model, stored_auc, candidate_auc, promoted)
