import pyarrow as pa
import pyarrow.parquet as pq

from hazecast.llm.cli import main
from hazecast.llm.queries import TOKENIZER_FILE
from hazecast.llm.vocabulary import get_tokenizer_path
from tests.llm.corpus import make_unique_text


def test_extract_clean_score_shard_and_pack_end_to_end(spark, tmp_path):
    def run_job(job: str, source: str, *options: str) -> dict:
        main([job, str(tmp_path / source), str(tmp_path / job), *options])
        return pq.read_table(tmp_path / job).to_pydict()

    texts = [make_unique_text(60, 0), "too short", make_unique_text(80, 2)]
    pages = [
        f"<nav><a href=/>Home</a></nav><article><p>{text}</article>" for text in texts
    ]
    pq.write_table(
        pa.table({"doc_id": [0, 1, 2], "source": ["a", "a", "b"], "html": pages}),
        tmp_path / "pages",
    )
    assert run_job("extract", "pages")["text"] == texts
    assert run_job("clean", "extract", "--of", "repetition")["doc_id"] == [0, 2]
    assert sorted(
        run_job("score", "extract", "--train", str(tmp_path / "clean"))["n_known"]
    ) == [1, 61, 81]
    assert run_job("shard", "clean", "--shards", "2")["shard"] == [0, 1]
    sequences = run_job(
        "pack",
        "clean",
        "--tokenizer",
        get_tokenizer_path(TOKENIZER_FILE),
        "--end-id",
        "1",
    )
    assert [
        (len(ids), len(pieces))
        for ids, pieces in zip(sequences["ids"], sequences["pieces"])
    ] == [(4 * 2048, 2)]
