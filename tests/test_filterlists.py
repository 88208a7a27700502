import ipaddress
import random

import pyarrow as pa

from pagetables.plans import filterlists
from pagetables.plans.filterlists import shortest_list, write_range


def test_lists_match_the_standard_library():
    rng = random.Random(2)
    for bits, network in ((32, ipaddress.IPv4Network), (128, ipaddress.IPv6Network)):
        for _ in range(200):
            length = bits - 6
            some = [network((rng.randrange(64) << 4 | 10 << (bits - 12), rng.randrange(length, bits + 1)), strict=False) for _ in range(rng.randrange(1, 30))]
            wanted = [str(n) for n in ipaddress.collapse_addresses(some)]
            assert shortest_list([f" {n}\n" for n in some] * 2, bits) == wanted


def test_malformed_prefixes_are_skipped():
    bad = [None, "", "None", "10.0.0.0", "10.0.0.0/33", "10.0.0.0/08", "010.0.0.0/8", "10.0.0/8", "10.0.0.0/255.0.0.0", "::/0", "1.2.3.256/32"]
    assert shortest_list(bad, 32) == []
    assert shortest_list([*bad, "0.0.0.0/1", "130.1.2.3/1"], 32) == ["0.0.0.0/0"]
    assert shortest_list(["fe80::1%eth0/64", "1.2.3.4/8", "2001:DB8:0::/33", "2001:db8:8000::/33"], 128) == ["2001:db8::/32"]


def test_ipv6_text():
    texts = {"0:0:0:0:0:0:0:0": "::", "1:0:0:2:0:0:0:3": "1:0:0:2::3", "1:0:0:2:3:0:0:4": "1::2:3:0:0:4", "0:0:0:0:0:ffff:102:304": "::ffff:102:304"}
    texts |= {"1:0:2:3:4:5:6:7": "1:0:2:3:4:5:6:7", "1:2:3:4:5:6:0:0": "1:2:3:4:5:6::", "0:0:1:2:3:4:5:10": "::1:2:3:4:5:10", "10:0:0:0:0:0:0:1": "10::1"}
    for groups, text in texts.items():
        assert write_range(int(ipaddress.ip_address(groups)), 128, 128) == f"{text}/128"


def test_few_lists_are_held_as_python_objects(monkeypatch):
    held, most = 0, 0

    class Listed(list):
        def __init__(self, *args):
            nonlocal held, most
            super().__init__(*args)
            held += 1
            most = max(most, held)

        def __del__(self):
            nonlocal held
            held -= 1

    monkeypatch.setattr(filterlists.F, "arrow_udf", lambda function, _: lambda column: function)
    monkeypatch.setattr(filterlists, "shortest_list", lambda prefixes, bits: Listed(prefixes))
    pages = [["10.0.0.0/8"], None, []] * 100
    assert filterlists.shortest(None, 32)(pa.array(pages)).to_pylist() == [page or [] for page in pages]
    assert most < 50
