"""Predicting a categorical column from free text with a Spark ML pipeline.

Text is split into lower-case word tokens and hashed into a fixed number of
term-frequency features; a multinomial logistic regression is fitted on
them. Each training iteration is one distributed aggregation of gradients
whose size is classes x features, fixed by ``num_features`` and the number of
classes rather than by the data; scoring is a map-only pass with that model.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, IndexToString, RegexTokenizer, StringIndexer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Tokens are runs of letters, digits, '#' and '+' (so "C", "C++" and "C#" stay
# distinct); everything else, including '-', '_' and '/', separates tokens.
TOKEN_PATTERN = r"[^\p{L}\p{N}#+]+"


def text_classifier(text: str, num_features: int = 1 << 14, max_iter: int = 30,
                    reg_param: float = 0.01) -> Pipeline:
    """Tokenise ``text``, hash it and fit a multinomial logistic regression on ``_label``."""
    return Pipeline(stages=[
        RegexTokenizer(inputCol=text, outputCol="_tokens", pattern=TOKEN_PATTERN,
                       toLowercase=True, minTokenLength=1),
        HashingTF(inputCol="_tokens", outputCol="_tf", numFeatures=num_features),
        LogisticRegression(featuresCol="_tf", labelCol="_label", predictionCol="_pred",
                           family="multinomial", maxIter=max_iter, regParam=reg_param),
    ])


def predict_labels(train: DataFrame, score: DataFrame, text: str, label: str,
                   out: str) -> DataFrame:
    """Fit on ``train`` and add ``out``, the predicted ``label``, to every row of ``score``.

    Labels are indexed on the training rows only, so scored rows may carry
    any label (or none) and are never dropped.
    """
    indexer = StringIndexer(inputCol=label, outputCol="_label").fit(train)
    model = text_classifier(text).fit(indexer.transform(train))
    scored = model.transform(score)
    back = IndexToString(inputCol="_pred", outputCol=out, labels=indexer.labelsArray[0])
    return back.transform(scored).drop("_tokens", "_tf", "rawPrediction", "probability", "_pred")


def repository_text(name: str = "repo_name", description: str = "description",
                    topics: str = "topics") -> Column:
    """Name, description and topics as one text."""
    return F.concat_ws(" ", F.col(name), F.col(description), F.array_join(F.col(topics), " "))
