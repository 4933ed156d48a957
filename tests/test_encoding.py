from segmenta.operators import encoding

DEMO = [("curitiba", "baixo", "Sim", "ativo", 100), ("interior", "alto", "Não", "ativo", 200),
        ("curitiba", "medio", "Sim", "cancelado", 150), ("interior", "muito_alto", "Não", "solicitou_cancel", 300)]
DDL = "regiao string, faixa_valor string, cliente_fidelizado string, is_churner string, valor_numerico int"
COLS = ["regiao", "faixa_valor", "cliente_fidelizado", "is_churner"]


def _codes(spark, method):
    df = spark.createDataFrame(DEMO, DDL)
    out = encoding.transform(df, encoding.fit_encoder(df, COLS, method), COLS).collect()
    return {c: [r[c] for r in out] for c in COLS + ["valor_numerico"]}


def test_encoder_demo_label(spark):
    got = _codes(spark, "label")
    assert got["regiao"] == [0, 1, 0, 1] and got["faixa_valor"] == [1, 0, 2, 3]
    assert got["cliente_fidelizado"] == [1, 0, 1, 0] and got["is_churner"] == [0, 0, 1, 2]
    assert got["valor_numerico"] == [100, 200, 150, 300]


def test_encoder_demo_ordinal(spark):
    got = _codes(spark, "ordinal")
    assert got["regiao"] == [1, 0, 1, 0] and got["faixa_valor"] == [1, 3, 2, 4]
    assert got["cliente_fidelizado"] == [1, 0, 1, 0] and got["is_churner"] == [0, 0, 2, 1]


def test_label_and_codes_nulls(spark):
    df = spark.createDataFrame([("b",), (None,), ("a",)], "x string")
    label = encoding.transform(df, encoding.fit_encoder(df, ["x"], "label"), ["x"]).collect()
    assert [r["x"] for r in label] == [2, 0, 1]
    codes = encoding.encode_codes(df, ["x"]).collect()
    assert [r["x"] for r in codes] == [1, -1, 0]


def test_unseen_values_and_round_trip(spark):
    df = spark.createDataFrame(DEMO, DDL)
    dictionary = encoding.fit_encoder(df, COLS, "label")
    new = spark.createDataFrame([("londrina", "baixo", None, "ativo", 1)], DDL)
    assert encoding.transform(new, dictionary, COLS).first()["regiao"] == -1
    decoded = encoding.decode(encoding.transform(df, dictionary, COLS), dictionary, COLS).collect()
    assert [tuple(r[c] for c in COLS) for r in decoded] == [row[:4] for row in DEMO]


def test_unknown_method_rejected(spark):
    df = spark.createDataFrame(DEMO, DDL)
    try:
        encoding.fit_encoder(df, COLS, "onehot")
    except ValueError:
        return
    raise AssertionError("unknown method accepted")


def test_detected_columns(spark):
    df = spark.createDataFrame(DEMO, DDL)
    fitted = encoding.fit_encoder(df, None, "label")
    assert set(r["coluna"] for r in fitted.select("coluna").distinct().collect()) == set(COLS)


def _by_id(rows, cols):
    return sorted(tuple(r[c] for c in ["id", *cols]) for r in rows)


def test_large_dictionaries_join_like_literals(spark, monkeypatch):
    rows = [(i, *DEMO[i % 4][:4]) for i in range(8)] + [(8, None, "baixo", None, "ativo"), (9, "londrina", None, "Sim", None)]
    df = spark.createDataFrame(rows, "id int, " + ", ".join(f"{c} string" for c in COLS))
    for method in ("label", "ordinal", "codes"):
        dictionary = encoding.fit_encoder(df.where("id < 8"), COLS, method)
        small = _by_id(encoding.transform(df, dictionary, COLS).collect(), COLS)
        small_back = _by_id(encoding.decode(encoding.transform(df, dictionary, COLS), dictionary, COLS).collect(), COLS)
        monkeypatch.setattr(encoding, "MAX_LITERAL_ENTRIES", 1)
        assert encoding._lookup(dictionary)[3] == set(COLS)
        large = _by_id(encoding.transform(df, dictionary, COLS).collect(), COLS)
        large_back = _by_id(encoding.decode(encoding.transform(df, dictionary, COLS), dictionary, COLS).collect(), COLS)
        monkeypatch.undo()
        assert large == small and large_back == small_back
