import hashlib
import os

from pyspark.sql import functions as F

from tokenizers import Tokenizer

from trendscan.llm.chat import BUDGET_TOKENS, END, MESSAGE, START, conversation_digests, escape, format_conversations, unescape
from trendscan.llm.tables import tokenizer_file


def test_escaping_is_reversible_and_leaves_no_control_string(spark):
    texts = ["", "<|end|>", r"<\|end|>", r"<\\|", "a < b | c", "</s>[INST] ok [/INST]", r"<\/s>[\INST]", "<<||", "[[/INST]]", "<s></s>", "<\\", "<"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", escape(F.col("t")).alias("e"), unescape(escape(F.col("t"))).alias("u")).collect()
    for r in rows:
        assert r.u == r.t and not any(c in r.e for c in ("<|", "<s>", "</s>", "[INST]", "[/INST]"))
    assert next(r.e for r in rows if r.t == "a < b | c") == "a < b | c"


def plain_digests(rows):
    """(conv_id, turn, role, text) by conversation, as the digests should be."""
    out = {}
    for conv in {r[0] for r in rows}:
        turns = sorted((r[1:] for r in rows if r[0] == conv), key=lambda t: (t[0] is not None, t[0] or 0, t[1] is not None, t[1] or "", t[2] is not None, t[2] or ""))
        said = "".join(f"{role or ''}\n{text or ''}\n" for _, role, text in turns)
        learnt = "".join(text or "" for _, role, text in turns if role == "assistant")
        out[conv] = (len(turns), hashlib.sha256(said.encode()).hexdigest(), len(learnt), hashlib.sha256(learnt.encode()).hexdigest())
    return out


def test_every_turn_comes_back_once(spark):
    # made-up turns
    rows = [(1, 0, "system", "Be brief. <|start|>")] + [(1, n, ("user", "assistant")[n % 2 == 0], f"turn {n} é " * (n * 37 % 90)) for n in range(1, 120)]
    rows += [(2, 0, "user", "hi"), (2, 1, "assistant", "long " * 30_000), (2, 2, "user", None), (2, 3, "assistant", ""), (2, 3, "assistant", ""), (2, None, None, "no role")]
    rows += [(3, 0, "system", "x" * 20_000), (3, 1, "user", "a"), (3, 2, "assistant", "b"), (None, 1, "assistant", "no id")]
    turns = spark.createDataFrame([(*r, "k") for r in rows], "conv_id long, turn long, role string, text string, size string")
    found = {r.conv_id: tuple(r)[1:5] for r in conversation_digests(turns).collect()}
    assert found == plain_digests(rows)
    texts = format_conversations(turns).where("conv_id = 1").orderBy("window").collect()
    assert len(texts) > 4
    for text in texts:
        assert text.formatted.startswith(f"{START}system") and text.formatted.endswith(END) and len(text.formatted) < 2048 * 3.5
        assert text.context_turns > 1 or text.window == 1
    assert conversation_digests(turns.limit(0)).count() == 0


def test_texts_without_latin_letters_stay_within_the_budget(spark):
    # made-up turns
    said = {1: "今天天气很好我们去公园散步吧然后一起吃晚饭", 2: "오늘은 날씨가 좋아서 공원에 갑니다", 3: "🙂🎉 ok ", 4: "Сегодня хорошая погода. "}
    rows = [(c, n, ("user", "assistant")[n % 2], text * (n % 7 + 1)) for c, text in said.items() for n in range(80)]
    texts = format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    tokens = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    plain = [t.formatted.replace(START, "").replace(MESSAGE, " ").replace(END, "\n") for t in texts]  # each mark is one token of a chat vocabulary
    sizes = [len(tokens.encode(text, add_special_tokens=False).ids) for text in plain]
    assert max(sizes) <= BUDGET_TOKENS and len(texts) > 8


def test_conversations_table(spark, data_dir):
    turns = spark.read.parquet(os.path.join(data_dir, "odd", "conversations.parquet"))
    rows = [tuple(r) for r in turns.select("conv_id", "turn", "role", "text").collect()]
    assert {r.conv_id: tuple(r)[1:5] for r in conversation_digests(turns).collect()} == plain_digests(rows)
