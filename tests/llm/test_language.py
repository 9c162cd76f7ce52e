import numpy as np

from leadpulse.llm import language


def test_gradients_equal_differences():
    network = language.ByteNetwork(3, hidden=4)
    network.p = {k: v.astype(np.float64) for k, v in network.p.items()}
    chance = np.random.default_rng(0)
    x, y = chance.integers(1, 256, (6, 5)).astype(np.uint8), np.array([0, 1, 2, 1, 0])
    x[4:, 2] = 0
    _, grads = network.gradients(x, y)
    for name, g in grads.items():
        at = np.unravel_index(np.abs(g).argmax(), g.shape)
        losses = []
        for step in (1e-3, -2e-3):
            network.p[name][at] += step
            losses.append(network.gradients(x, y)[0])
        network.p[name][at] += 1e-3
        assert abs((losses[0] - losses[1]) / 2e-3 - g[at]) < 2e-3 * max(1, abs(g[at]))


def test_totals_equal_summed_positions():
    network = language.ByteNetwork(3)
    network.p["in_f"] *= 100  # saturated gates too
    x = np.random.default_rng(0).integers(1, 256, (9, 7)).astype(np.uint8)
    x[5:, 3] = 0
    summed = (network.positions(x)[0] * (x > 0)[:, :, None]).sum(0)
    assert np.allclose(network.totals(x), summed, atol=1e-4)


def test_held_out_texts(spark):
    # Invented languages: words of different letters.
    chance, letters = np.random.default_rng(1), {"aa": "abcdefgh", "bb": "qrstuvwé"}
    write = lambda lang, n: " ".join("".join(chance.choice(list(letters[lang]), 5)) for _ in range(n))
    rows = [(i, write(lang, 1 + i % 50), lang) for i in range(200) for lang in [("aa", "bb")[i % 2]]]
    docs = spark.createDataFrame([*rows, (900, None, "aa"), (901, " 12!", "bb"), (902, "", None)], "doc_id long, text string, lang string")
    network, languages = language.train(docs.filter("doc_id < 100"))
    got = {r.doc_id: r for r in language.identify(docs, network, languages).collect()}
    assert languages == ["aa", "bb"] and len(got) == 203
    assert np.mean([got[i].lang_pred == lang for i, _, lang in rows if i >= 100]) > 0.97
    assert all(got[i].lang_pred == "und" for i in (900, 901, 902)) and all(0 <= r.score <= 1 for r in got.values())
    assert language.identify(docs.limit(0), network, languages).count() == 0
