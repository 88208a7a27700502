"""Small registry and routing pages for tests. All names, numbers and hosts
are made up for the tests."""

import datetime as dt

REGISTRY_PAGE = """<html><head><script>var labels=["IPv4 Prefixes"];</script></head><body>
<div class="view_fields">
  <div class="row view_row"><div>IPv4 Prefixes</div><div data-edit-name="info_prefixes4">1</div></div>
  <div class="row view_row"><div>IPv6 Prefixes</div><div data-edit-name="info_prefixes6">23</div></div>
  <div class="row view_row"><div>Last Updated</div><div data-edit-name="updated">2023-12-31T08:00:00Z</div></div>
</div>
<div id="list-exchanges">
  <div class="row item header"><div class="col-xs-4">Exchange</div></div>
  <div class="row item"><div class="col-a"><a href="/ix/7">S&atilde;o IX</a><div class="asn">64500</div></div>
    <div class="col-b"><div data-edit-name="ipaddr4">192.0.2.1</div></div>
    <div class="col-c"><div class="speed">10G</div><div data-edit-type="bool">Yes</div></div></div>
  <div class="row item"><div class="col-a"><a href="/ix/8">North IX</a></div>
    <div class="col-b"><div data-edit-name="ipaddr4">
             192.0.2.9        
</div><div data-edit-name="ipaddr6"></div></div>
    <div class="col-c"><div class="speed">100G</div></div></div>
  <div class="row item odd"><div class="col-a"><a href="/ix/9">Skipped</a></div></div>
</div>
<div id="list-facilities">
  <div class="row item"><div class="col-a"><a href="/fac/9">North Hall (A, B)</a><div>64500</div></div>
    <div class="col-b"><div class="country">Freedonia</div><div class="city">Port  Alder</div></div></div>
  <div class="row item"><div class="col-a"><a href="/fac/10">East Hall</a></div>
    <div class="col-b"><div class="country">Freedonia</div></div></div>
</div>
</body></html>"""

ROUTING_PAGE = """<html><head><script>var s="Prefixes Originated (v4): 99999";</script></head><body>
<div>Prefixes Originated (v4): 1,234<br>Prefixes Originated (v6): 3</div>
<div id="prefixes"><table><thead><tr><th>Prefix</th></tr></thead><tbody>
  <tr><td><a href="/net/192.0.2.0/24">192.0.2.0/24</a></td><td> Example Net </td></tr>
  <tr><td>no link</td><td>&nbsp;Second&#x3000;</td></tr>
</tbody></table></div>
<div id="peers"><table><tbody>
  <tr><td>1</td><td> Example Transit </td><td>X</td><td><a href="/AS64501">AS64501</a></td></tr>
</tbody></table></div>
<div id="ix"><table><tbody>
  <tr><td><a href="/exchange/e">Example IX</a></td><td>FD</td><td>Port Alder</td>
      <td class="font-small">192.0.2.1<br/>192.0.2.2<br/></td><td class="font-small"></td></tr>
</tbody></table></div>
<div id="footer"> Updated 6 Jan 2024 10:00 UTC</div>
</body></html>"""

DAY = dt.datetime(2024, 1, 1, 12, 0, 0)


def pages_frame(spark, rows):
    return spark.createDataFrame(rows, "page_id long, source_url string, fetched_at timestamp, html string")


def registry_page(ports=(), facilities=()):
    """A made-up registry page: ports are (exchange, id, IPv4, IPv6, speed),
    facilities (name, id, country, city)."""
    listed = "".join(
        f'<div class="row item"><div class="col-a"><a href="/ix/{i}">{name}</a></div><div class="col-b">'
        f'<div data-edit-name="ipaddr4">{v4}</div><div data-edit-name="ipaddr6">{v6}</div></div>'
        f'<div class="col-c"><div class="speed">{speed}</div></div></div>'
        for name, i, v4, v6, speed in ports
    )
    halls = "".join(
        f'<div class="row item"><div class="col-a"><a href="/fac/{i}">{name}</a></div><div class="col-b">'
        f'<div class="country">{country}</div><div class="city">{city}</div></div></div>'
        for name, i, country, city in facilities
    )
    return f'<html><body><div id="list-exchanges">{listed}</div><div id="list-facilities">{halls}</div></body></html>'


def routing_page(prefixes=(), peers=(), exchanges=(), prefixes6=()):
    """A made-up routing report: peers are (description, ASN), exchanges
    (name, country code, city, IPv4 addresses)."""
    tables = {
        "prefixes": [f'<td><a href="#">{p}</a></td><td>x</td>' for p in prefixes],
        "prefixes6": [f'<td><a href="#">{p}</a></td><td>x</td>' for p in prefixes6],
        "peers": [f'<td>1</td><td>{name}</td><td></td><td><a href="#">AS{asn}</a></td>' for name, asn in peers],
        "ix": [f'<td><a href="#">{n}</a></td><td>{c}</td><td>{t}</td><td>{"<br/>".join(v4)}</td><td></td>' for n, c, t, v4 in exchanges],
    }
    return "<html><body>" + "".join(
        f'<div id="{name}"><table><tbody>{"".join(f"<tr>{row}</tr>" for row in rows)}</tbody></table></div>' for name, rows in tables.items()
    ) + "</body></html>"
