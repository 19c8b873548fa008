"""Default models for jobs, resolved from the Spark configuration when the caller passes none.

| Setting                                   | Meaning                                      |
| ----------------------------------------- | -------------------------------------------- |
| `spark.threadmill.chat.url`               | Chat-completions endpoint                    |
| `spark.threadmill.chat.model`             | Name of the model to request                 |
| `spark.threadmill.chat.keyVariable`       | Executor env variable holding the API key    |
| `spark.threadmill.chat.requestsPerMinute` | Service rate limit                           |
| `spark.threadmill.chat.maxTasks`          | Maximum concurrent tasks calling the service |
| `spark.threadmill.encoder.dir`            | Directory of a pretrained ONNX encoder       |
| `spark.threadmill.encoder.dimension`      | Embedding dimension of that encoder          |
"""

from pyspark.sql import SparkSession

from threadmill.functions.vectors import DIMENSION
from threadmill.models.chat import ChatModel, FirstWordsModel, HostedChatModel
from threadmill.models.encoders import Encoder, HashingEncoder, OnnxSentenceEncoder


def _get_setting(spark: SparkSession, name: str) -> str | None:
    return spark.conf.get(f"spark.threadmill.{name}", None)


def hosted_chat_model(spark: SparkSession) -> ChatModel | None:
    """Return the hosted chat model configured for the session, or None."""
    url = _get_setting(spark, "chat.url")
    if not url:
        return None
    rate_limit = (
        _get_setting(spark, "chat.requestsPerMinute")
        or HostedChatModel.requests_per_minute
    )
    return HostedChatModel(
        url=url,
        name=spark.conf.get("spark.threadmill.chat.model"),
        api_key_variable=_get_setting(spark, "chat.keyVariable"),
        requests_per_minute=float(rate_limit),
        max_tasks=int(
            _get_setting(spark, "chat.maxTasks") or HostedChatModel.max_tasks
        ),
    )


def pretrained_encoder(spark: SparkSession) -> Encoder | None:
    """Return the pretrained encoder configured for the session, or None."""
    model_dir = _get_setting(spark, "encoder.dir")
    if not model_dir:
        return None
    return OnnxSentenceEncoder(
        model_dir, int(_get_setting(spark, "encoder.dimension") or DIMENSION)
    )


def default_title_model(spark: SparkSession) -> ChatModel:
    """Return the hosted model, falling back to the offline title summarizer."""
    return hosted_chat_model(spark) or FirstWordsModel()


def default_encoder(spark: SparkSession) -> Encoder:
    """Return the pretrained encoder, falling back to the offline hashing encoder."""
    return pretrained_encoder(spark) or HashingEncoder()
