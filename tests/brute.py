"""Plain-Python restatements of the reply readers, used to check the Spark
readers row by row on small tables.  They walk each payload with ``json`` and
``xml.etree`` the way a person would read the reply formats, one reply at a time."""

from __future__ import annotations

import datetime as dt
import json
import re
import xml.etree.ElementTree as ET
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

UPC = re.compile(r"[0-9]{1,12}")


def strip_ns(root):
    for el in root.iter():
        if isinstance(el.tag, str) and "}" in el.tag:
            el.tag = el.tag.split("}", 1)[1]
        el.attrib = {k.split("}", 1)[-1]: v for k, v in el.attrib.items()}
    return root


def parse_xml(text):
    try:
        return strip_ns(ET.fromstring(text.encode("utf-8")))
    except ET.ParseError:
        return None


def money(text):
    if text is None:
        return None
    try:
        return Decimal(str(text).strip()).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return None


def as_int(text):
    if text is None:
        return None
    try:
        return int(str(text).strip())
    except ValueError:
        return None


def distinct(rows):
    seen, out = set(), []
    for r in sorted(rows, key=lambda r: r["seq"]):
        if r["seq"] not in seen:
            seen.add(r["seq"])
            out.append(r)
    return out


def json_text(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, str):
        return v
    return json.dumps(v)


def json_bool(v):
    if isinstance(v, bool):
        return v
    if isinstance(v, str) and v.lower() in ("true", "false"):
        return v.lower() == "true"
    return None


def search_json(responses):
    out = []
    for r in distinct([r for r in responses if r["kind"] in ("search_json", "keyword_json")]):
        try:
            doc = json.loads(r["payload"]) if r["payload"] is not None else None
        except ValueError:
            continue
        if not isinstance(doc, dict) or not isinstance(doc.get("items"), list):
            continue
        for pos, it in enumerate(doc["items"], 1):
            if not isinstance(it, dict) or "itemId" not in it:
                continue
            upc = it.get("upc")
            if not isinstance(upc, str) or not UPC.fullmatch(upc):
                continue
            out.append((r["seq"], pos, as_int(it.get("itemId")), json_text(it.get("name")), money(it.get("salePrice")),
                        upc.zfill(12), json_text(it.get("modelNumber")), json_text(it.get("brandName")),
                        json_text(it.get("stock")), json_bool(it.get("availableOnline")),
                        json_text(it.get("freeShippingOver35Dollars")), json_bool(it.get("clearance")),
                        r["fetched_at"], r["request_key"] if r["kind"] == "search_json" else None))
    return out


def lookups(responses):
    out = []
    for r in distinct([r for r in responses if r["kind"] == "lookup_json"]):
        try:
            doc = json.loads(r["payload"]) if r["payload"] is not None else None
        except ValueError:
            continue
        if not isinstance(doc, dict) or not isinstance(doc.get("items"), list):
            continue
        for pos, it in enumerate(doc["items"], 1):
            upc = it.get("upc")
            out.append((r["seq"], pos, as_int(it.get("itemId")), json_text(it.get("name")), money(it.get("salePrice")),
                        None if upc is None else json_text(upc), json_text(it.get("modelNumber")),
                        json_text(it.get("brandName")), json_text(it.get("stock")),
                        json_bool(it.get("availableOnline")), json_text(it.get("freeShippingOver35Dollars")),
                        json_bool(it.get("clearance")), r["fetched_at"]))
    return out


def search_xml(responses):
    out = []
    for r in distinct([r for r in responses if r["kind"] == "search_xml"]):
        root = parse_xml(r["payload"]) if r["payload"] is not None else None
        if root is None:
            continue
        for pos, it in enumerate(root.findall("items/item"), 1):
            f = {c.tag: c.text for c in it}
            upc = f.get("upc")
            if upc is None or not UPC.fullmatch(upc):
                continue
            out.append((r["seq"], pos, as_int(f.get("itemId")), f.get("name"), money(f.get("salePrice")),
                        upc.zfill(12), f.get("brandName"), f.get("stock"), json_bool(f.get("availableOnline")),
                        f.get("freeShippingOver35Dollars"), r["fetched_at"]))
    return out


def classify(responses):
    out = []
    kinds = ("search_json", "keyword_json", "search_xml", "lookup_json")
    for r in distinct([r for r in responses if r["kind"] in kinds]):
        fmt = "xml" if r["kind"] == "search_xml" else "json"
        p = r["payload"]
        code, total, doc, root = None, None, None, None
        if p is None:
            code = "no_data_returned_from_api"
        else:
            if fmt == "json":
                try:
                    doc = json.loads(p)
                except ValueError:
                    doc = None
            if doc is not None:
                try:
                    code = json_text(doc["errors"][0]["code"])
                except (KeyError, IndexError, TypeError):
                    code = None
            else:
                root = parse_xml(p)
                if root is None:
                    code = "ET.fromstring_error"
                else:
                    e = root.find("error/code")
                    code = e.text if e is not None else None
        if code is None and r["kind"] != "lookup_json":
            if doc is not None:
                present = isinstance(doc, dict) and doc.get("totalResults") is not None
                value = doc.get("totalResults") if present else None
            else:
                node = root.find("totalResults") if root is not None else None
                present = node is not None
                value = node.text if present else None
            if not present:
                code = "totalResults_tag_not_found"
            elif as_int(value) == 0:
                code = "totalResults_value_is_0"
            else:
                total = as_int(value)
        out.append((r["seq"], r["request_id"], r["kind"], fmt, code, total))
    return out


def rank_slots(node):
    ranks = node.findall("SalesRankings/SalesRank") if node is not None else []
    cells = []
    for i in range(4):
        if i < len(ranks):
            cells += [as_int(ranks[i].findtext("Rank")), ranks[i].findtext("ProductCategoryId")]
        else:
            cells += [None, None]
    return cells


def matches(responses):
    out = []
    for r in distinct([r for r in responses if r["kind"] == "match_xml"]):
        root = parse_xml(r["payload"]) if r["payload"] is not None else None
        if root is None:
            continue
        for rpos, res in enumerate(root.findall("GetMatchingProductForIdResult"), 1):
            if res.find("Error") is not None:
                continue
            prods = res.findall("Products/Product")
            for ppos, p in enumerate(prods, 1):
                attrs = p.find("AttributeSets/ItemAttributes")
                out.append(tuple([r["seq"], rpos, ppos, res.get("Id"), res.get("IdType"),
                                  p.findtext("Identifiers/MarketplaceASIN/ASIN"),
                                  attrs.findtext("Title") if attrs is not None else None,
                                  attrs.findtext("Brand") if attrs is not None else None,
                                  p.findtext("Relationships/VariationParent/Identifiers/MarketplaceASIN/ASIN"),
                                  len(prods)] + rank_slots(p)))
    return out


def competitive_prices(responses):
    best = {}
    for r in distinct([r for r in responses if r["kind"] == "price_xml"]):
        root = parse_xml(r["payload"]) if r["payload"] is not None else None
        if root is None:
            continue
        for res in root.findall("GetCompetitivePricingForASINResult"):
            prod = res.find("Product")
            comp = None
            if prod is not None:
                for cp in prod.findall("CompetitivePricing/CompetitivePrices/CompetitivePrice"):
                    if cp.get("condition") == "New":
                        landed = cp.findtext("Price/LandedPrice/Amount")
                        comp = money(landed if landed is not None else cp.findtext("Price/ListingPrice/Amount"))
            trades = prod.findall("CompetitivePricing/TradeInValue") if prod is not None else []
            trade = money(trades[-1].findtext("Amount")) if trades else None
            best[(r["seq"], res.get("ASIN"))] = tuple([r["seq"], res.get("ASIN"), comp, trade] + rank_slots(prod))
    return list(best.values())


def offers(responses):
    out = []
    for r in distinct([r for r in responses if r["kind"] == "offers_xml"]):
        root = parse_xml(r["payload"]) if r["payload"] is not None else None
        if root is None:
            continue
        for rpos, res in enumerate(root.findall("GetLowestOfferListingsForASINResult"), 1):
            listing = res.findall("Product/LowestOfferListings/LowestOfferListing")
            if not listing:
                out.append((r["seq"], rpos, None, res.get("ASIN"), None, None))
            for opos, o in enumerate(listing, 1):
                out.append((r["seq"], rpos, opos, res.get("ASIN"), o.findtext("Qualifiers/FulfillmentChannel"),
                            money(o.findtext("Price/LandedPrice/Amount"))))
    return out


def supply(responses):
    out = []
    for r in distinct([r for r in responses if r["kind"] == "supply_xml"]):
        root = parse_xml(r["payload"]) if r["payload"] is not None else None
        if root is None:
            continue
        for mpos, m in enumerate(root.findall("ListInventorySupplyResult/InventorySupplyList/member"), 1):
            sku = m.findtext("SellerSKU")
            if sku is None:
                continue
            avail = as_int(m.findtext("InStockSupplyQuantity"))
            avail = 0 if avail is None else avail
            total = as_int(m.findtext("TotalSupplyQuantity"))
            out.append((r["seq"], mpos, sku, m.findtext("FNSKU"), avail, 0 if total is None else total - avail))
    return out


def taxonomy_leaves(responses):
    trees = [r for r in responses if r["kind"] == "taxonomy_xml"]
    if not trees:
        return []
    newest = max(trees, key=lambda r: r["seq"])
    root = parse_xml(newest["payload"])
    out = []
    for d in root.findall("category"):
        for c in d.findall("children/category"):
            for s in c.findall("children/category"):
                def part(node, n):
                    bits = node.findtext("id").split("_")
                    return as_int(bits[n]) if len(bits) > n else None
                out.append((s.findtext("id"), part(d, 0), d.findtext("name"), part(c, 1), c.findtext("name"),
                            part(s, 2), s.findtext("name")))
    return out


def crawl_status(responses, taxonomy, as_of):
    """Crawl outcome per taxonomy leaf, from the classified category pages."""
    rows = {r["seq"]: r for r in responses}
    pages = {}
    for seq, _, kind, _, code, total in classify(responses):
        if kind in ("search_json", "search_xml"):
            r = rows[seq]
            pages.setdefault(r["request_key"], []).append((seq, r["page"], code, total, r["payload"] is not None))
    out = []
    for leaf in taxonomy:
        crawl = sorted(pages.get(leaf["full_id"], []))
        if not crawl:
            out.append((leaf["full_id"], leaf["success"], None, leaf["last_searched"], leaf["num_items"]))
            continue
        codes = []
        for _, _, code, _, _ in crawl:
            if code is not None and code not in codes:
                codes.append(code)
        coded = [c for c in crawl if c[2] is not None]
        if coded and coded[-1][2] in ("4003", "totalResults_value_is_0"):
            total = 0
        elif coded:
            total = -1
        else:
            firsts = [c for c in crawl if c[1] == 1]
            total = firsts[0][3] if firsts else None
        good = total is not None and total >= 0
        out.append((leaf["full_id"], ",".join(codes) if codes else "success", sum(c[4] for c in crawl),
                    as_of if good else leaf["last_searched"], total if good else leaf["num_items"]))
    return out


def page_starts(responses):
    """Page offsets per search key from the newest first-page total."""
    rows = {r["seq"]: r for r in responses}
    newest = {}
    for seq, _, kind, _, code, total in classify(responses):
        r = rows[seq]
        if kind == "lookup_json":
            continue
        key = r["request_key"]
        newest.setdefault(key, None)
        if r["page"] == 1 and (newest[key] is None or seq > newest[key][0]):
            newest[key] = (seq, total)
    out = []
    for key, hit in newest.items():
        total = (hit[1] if hit else None) or 0
        last = max(1, min(total, 1000))
        out += [(key, start) for start in range(1, last + 1, 25)]
    return out


def _d(x):
    return None if x is None else Decimal(str(x))


def half_even(x):
    from decimal import ROUND_HALF_EVEN
    return None if x is None else x.quantize(Decimal("0.01"), rounding=ROUND_HALF_EVEN)


def selling_price(c, f, m, stored):
    c, f, m = (v if v else None for v in (c, f, m))
    if f is not None and m is None:
        price = f
    else:
        present = [v for v in (c, f, m * Decimal("1.15") if m is not None else None) if v is not None]
        price = half_even(min(present)) if present else None
    return stored if price is None else price


DEPARTMENTS = None


def scored_products(responses, fee_results, catalog, listings, departments, department_map,
                    allowed=None, recompute_price=True, whole=False):
    """The discovery run restated one ASIN at a time.  ``allowed`` limits the
    catalog rows that may match (default: clean UPC and not a duplicate).
    With ``whole`` the products come as stored rows, for a following run."""
    counts = {}
    for row in catalog:
        if row["upc"] is not None:
            counts[row["upc"]] = counts.get(row["upc"], 0) + 1
    eligible = {}
    for row in catalog:
        dup = row["upc"] is not None and counts[row["upc"]] > 1
        upc = row["upc"]
        clean = upc.zfill(12) if upc is not None and UPC.fullmatch(upc) else None
        ok = (not dup) if allowed is None else row["wm_id"] in allowed
        if clean is not None and ok:
            eligible.setdefault(clean, []).append(row)
    asked = {}
    for r in responses:
        if r["kind"] == "match_xml" and r["request_key"] == "UPC":
            asked.setdefault(r["seq"], set()).update(r["request_ids"] or [])
    products = {row["asin"]: dict(row) for row in listings}
    unique = sorted((m for m in matches(responses) if m[4] == "UPC" and m[9] == 1), key=lambda m: (m[0], m[1]))
    first_seen = {}
    for m in unique:
        seq, rpos, _, rid, _, asin, title, brand, parent, _ = m[:10]
        ranks = m[10:18]
        item = None
        if rid in asked.get(seq, set()) and rid in eligible:
            item = min(eligible[rid], key=lambda x: x["wm_id"])
        if allowed is not None and item is None:
            continue  # a reply about an item that wasn't asked for
        if asin not in products:
            products[asin] = {k: None for k in listings[0]} if listings else {}
            products[asin]["asin"] = asin
            first_seen[asin] = True
        p = products[asin]
        if first_seen.pop(asin, False):
            p.update(az_name=title, az_brand=brand, wm_id=item["wm_id"] if item else None,
                     wm_name=item["name"] if item else None, upc=rid if item else None)
        p["wm_price"] = item["price"] if item else None
        stock = item["in_stock"] if item else None
        p["wm_instock"] = None if stock is None else stock.lower() == "available"
        ship = (item["free_ship"] or "").lower() if item and item["free_ship"] is not None else None
        p["free_ship"] = {"true": True, "false": False}.get(ship) if ship is not None else None
        p["var_parent"] = parent
        for i in range(4):
            p[f"salesrank{i + 1}"], p[f"catid{i + 1}"] = ranks[2 * i], ranks[2 * i + 1]
    newest = {}
    for row in competitive_prices(responses):
        seq, asin = row[0], row[1]
        if asin not in newest or seq > newest[asin][0]:
            newest[asin] = (seq, row)
    for asin, (_, row) in newest.items():
        if asin in products:
            p = products[asin]
            p["comp_price"], p["trade_in"] = row[2], row[3]
            for i in range(4):
                p[f"salesrank{i + 1}"], p[f"catid{i + 1}"] = row[4 + 2 * i], row[5 + 2 * i]
    lows = {}
    for seq, _, _, asin, channel, price in offers(responses):
        key = (seq, asin)
        lows.setdefault(key, [None, None])
        slot = {"Amazon": 0, "Merchant": 1}.get(channel)
        if slot is not None and price is not None:
            cur = lows[key][slot]
            lows[key][slot] = price if cur is None else min(cur, price)
    best = {}
    for (seq, asin), v in lows.items():
        if asin not in best or seq > best[asin][0]:
            best[asin] = (seq, v)
    for asin, (_, v) in best.items():
        if asin in products:
            products[asin]["lowest_fba"], products[asin]["lowest_merch"] = v
    fees = {}
    for f in fee_results:
        if f["asin"] not in fees or f["seq"] > fees[f["asin"]]["seq"]:
            fees[f["asin"]] = f
    for asin, f in fees.items():
        if asin in products:
            products[asin]["my_price"] = f["listing_price"]
            products[asin]["fees_est"] = Decimal("-1.00") if f["error_code"] != "" else f["total_fees"]
    sizes = {d["dept_name"]: d["num_products"] for d in departments}
    out = []
    for asin, p in products.items():
        if recompute_price:
            p["my_price"] = selling_price(p["comp_price"], p["lowest_fba"], p["lowest_merch"], p["my_price"])
        terms = (p["my_price"], p["wm_price"], p["fees_est"])
        p["net"] = None if any(t is None for t in terms) or p["fees_est"] == Decimal("-1.00") \
            else terms[0] - terms[1] - terms[2]
        if p["catid1"] is not None:
            dept, rank = None, None
            for i in range(1, 5):
                if p[f"catid{i}"] in department_map:
                    dept, rank = department_map[p[f"catid{i}"]], p[f"salesrank{i}"]
                    break
            size = sizes.get(dept)
            p["dept"] = dept
            p["salesrank"] = None if dept is None or rank is None or not size else rank / size
        out.append((asin, p["wm_id"], p["wm_price"], p["comp_price"], p["lowest_fba"], p["lowest_merch"],
                    p["my_price"], p["fees_est"], p["net"], p["dept"], p["salesrank"]))
    return list(products.values()) if whole else out


def hourly_changes(responses, fee_results, fee_landings, catalog, listings, departments, department_map):
    """The discovery run repeated for every hour; returns the changes of state and the last products."""
    def hour(stamp):
        return stamp.replace(minute=0, second=0, microsecond=0)

    landed = {r["seq"]: r["fetched_at"] for r in fee_landings}
    by_hour = {}
    for r in responses:
        by_hour.setdefault(hour(r["fetched_at"]), ([], []))[0].append(r)
    for f in fee_results:
        if f["seq"] in landed:
            by_hour.setdefault(hour(landed[f["seq"]]), ([], []))[1].append(f)
    products, out = listings, []
    for at in sorted(by_hour):
        before = {p["asin"] for p in products if p["net"] is not None and p["net"] > 0}
        products = scored_products(*by_hour[at], catalog, products, departments, department_map, whole=True)
        for p in products:
            now = p["net"] is not None and p["net"] > 0
            if now != (p["asin"] in before):
                out.append((at, p["asin"], "gained" if now else "lost", p["net"]))
    return out, products


def matched_products(responses, catalog, listings):
    """The match stage restated: UPC results through requested catalog items,
    ASIN results through stored listing pairs; one-product results upsert."""
    by_upc = {}
    for row in catalog:
        upc = row["upc"]
        if upc is not None and UPC.fullmatch(upc):
            by_upc.setdefault(upc.zfill(12), []).append(row)
    by_id = {row["wm_id"]: row for row in catalog}
    pair = {row["asin"]: row["wm_id"] for row in listings if row["wm_id"] is not None}
    asked = {}
    for r in responses:
        if r["kind"] == "match_xml" and r["request_key"] == "UPC":
            asked.setdefault(r["seq"], set()).update(r["request_ids"] or [])
    products = {row["asin"]: dict(row) for row in listings}
    fresh = set()
    for m in sorted((m for m in matches(responses) if m[9] == 1), key=lambda m: (m[0], m[1])):
        seq, _, _, rid, id_type, asin, title, brand, parent = m[:9]
        ranks = m[10:18]
        item, upc = None, None
        if id_type == "UPC" and rid in asked.get(seq, set()) and rid in by_upc:
            item = min(by_upc[rid], key=lambda x: x["wm_id"])
            upc = rid
        elif id_type == "ASIN" and rid in pair and pair[rid] in by_id:
            item = by_id[pair[rid]]
            upc = item["upc"]
        if id_type not in ("UPC", "ASIN"):
            continue
        if asin not in products:
            products[asin] = {k: None for k in listings[0]}
            products[asin]["asin"] = asin
            fresh.add(asin)
        p = products[asin]
        if asin in fresh:
            fresh.discard(asin)
            p.update(az_name=title, az_brand=brand, wm_id=item["wm_id"] if item else None,
                     wm_name=item["name"] if item else None, upc=upc)
        p["wm_price"] = item["price"] if item else None
        p["var_parent"] = parent
        p["salesrank1"], p["catid1"] = ranks[0], ranks[1]
    return [(p["asin"], p["az_name"], p["az_brand"], p["wm_id"], p["wm_price"], p["upc"], p["var_parent"],
             p["salesrank1"], p["catid1"]) for p in products.values()]


def _newest_prices(responses):
    newest = {}
    for row in competitive_prices(responses):
        if row[1] not in newest or row[0] > newest[row[1]][0]:
            newest[row[1]] = row
    lows = {}
    for seq, _, _, asin, channel, price in offers(responses):
        lows.setdefault((seq, asin), [None, None])
        slot = {"Amazon": 0, "Merchant": 1}.get(channel)
        if slot is not None and price is not None:
            cur = lows[(seq, asin)][slot]
            lows[(seq, asin)][slot] = price if cur is None else min(cur, price)
    best = {}
    for (seq, asin), v in lows.items():
        if asin not in best or seq > best[asin][0]:
            best[asin] = (seq, v)
    return newest, best


def refreshed_prices(responses, listings):
    newest, best = _newest_prices(responses)
    out = []
    for row in listings:
        p = dict(row)
        seen = False
        if p["asin"] in newest:
            seen = True
            r = newest[p["asin"]]
            p["comp_price"], p["trade_in"] = r[2], r[3]
        if p["asin"] in best:
            seen = True
            p["lowest_fba"], p["lowest_merch"] = best[p["asin"]][1]
        if seen:
            p["my_price"] = selling_price(p["comp_price"], p["lowest_fba"], p["lowest_merch"], p["my_price"])
        out.append((p["asin"], p["comp_price"], p["trade_in"], p["lowest_fba"], p["lowest_merch"], p["my_price"]))
    return out


def refreshed_fees(fee_results, listings):
    fees = {}
    for f in fee_results:
        if f["asin"] not in fees or f["seq"] > fees[f["asin"]]["seq"]:
            fees[f["asin"]] = f
    out = []
    for row in listings:
        p = dict(row)
        if p["asin"] in fees:
            f = fees[p["asin"]]
            p["my_price"] = f["listing_price"]
            p["fees_est"] = Decimal("-1.00") if f["error_code"] != "" else f["total_fees"]
        terms = (p["my_price"], p["wm_price"], p["fees_est"])
        net = None if any(t is None for t in terms) or p["fees_est"] == Decimal("-1.00") \
            else terms[0] - terms[1] - terms[2]
        out.append((p["asin"], p["my_price"], p["fees_est"], net))
    return out


def refreshed_supply(responses, skus):
    newest = {}
    for seq, pos, sku, _, avail, processing in supply(responses):
        if sku not in newest or (seq, pos) > newest[sku][0]:
            newest[sku] = ((seq, pos), avail, processing)
    out = []
    for s in skus:
        if s["sku"] in newest:
            out.append((s["sku"], newest[s["sku"]][1], newest[s["sku"]][2]))
        else:
            out.append((s["sku"], s["available"], s["processing"]))
    return out


def onboarded(responses, fee_results, catalog, listings, departments, department_map):
    """Hand-added items: looked-up items upsert the catalog, then the given ids
    match regardless of duplicate flags, without a price recompute."""
    ids = set()
    for r in responses:
        if r["kind"] == "lookup_json":
            for x in r["request_ids"] or []:
                try:
                    ids.add(int(x.strip()))
                except ValueError:
                    pass
    latest = {}
    for row in lookups(responses):
        seq, pos, wm_id = row[0], row[1], row[2]
        if wm_id is not None and (wm_id not in latest or (seq, pos) > latest[wm_id][0]):
            latest[wm_id] = ((seq, pos), row)
    cols = ("name", "price", "upc", "model", "brand", "in_stock", "avail_online", "free_ship", "clearance", "fetched")
    merged = {row["wm_id"]: dict(row) for row in catalog}
    for wm_id, (_, row) in latest.items():
        item = merged.setdefault(wm_id, {k: None for k in catalog[0]})
        item["wm_id"] = wm_id
        item.update(dict(zip(cols, row[3:13])))
    out = scored_products(responses, fee_results, list(merged.values()), listings, departments, department_map,
                          allowed=ids, recompute_price=False)
    return [(r[0], r[1], r[6], r[7], r[8], r[9], r[10]) for r in out if r[1] in ids]


def _n(x):
    return 0 if x is None else x


def _sync(p, catalog_by_id):
    item = catalog_by_id.get(p["wm_id"]) if p["wm_id"] is not None else None
    if item is None:
        return
    p["wm_price"] = item["price"]
    stock = None if item["in_stock"] is None else item["in_stock"].lower()
    p["wm_instock"] = {"available": True, "not available": False}.get(stock) if stock is not None else None
    ship = None if item["free_ship"] is None else item["free_ship"].lower()
    p["free_ship"] = {"true": True, "false": False}.get(ship) if ship is not None else None


def _observe(p, newest, best, fees):
    a = p["asin"]
    if a in newest:
        r = newest[a]
        p["comp_price"], p["trade_in"] = r[2], r[3]
        for i in range(4):
            p[f"salesrank{i + 1}"], p[f"catid{i + 1}"] = r[4 + 2 * i], r[5 + 2 * i]
    if a in best:
        p["lowest_fba"], p["lowest_merch"] = best[a][1]
    if a in fees:
        f = fees[a]
        p["my_price"] = f["listing_price"]
        p["fees_est"] = Decimal("-1.00") if f["error_code"] != "" else f["total_fees"]


def _rank_and_net(p, sizes, department_map):
    if p["catid1"] is not None:
        dept, rank = None, None
        for i in range(1, 5):
            if p[f"catid{i}"] in department_map:
                dept, rank = department_map[p[f"catid{i}"]], p[f"salesrank{i}"]
                break
        size = sizes.get(dept)
        p["dept"] = dept
        p["salesrank"] = None if dept is None or rank is None or not size else rank / size
    terms = (p["my_price"], p["wm_price"], p["fees_est"])
    p["net"] = None if any(t is None for t in terms) or p["fees_est"] == Decimal("-1.00") \
        else terms[0] - terms[1] - terms[2]


def _newest_fees(fee_results):
    fees = {}
    for f in fee_results:
        if f["asin"] not in fees or f["seq"] > fees[f["asin"]]["seq"]:
            fees[f["asin"]] = f
    return fees


def inventory_run(purchases, skus, responses, fee_results, catalog, listings, departments, department_map):
    """The inventory run restated: seed SKUs, balances, then refresh active products and supply."""
    table = {s["sku"]: dict(s) for s in skus}
    firsts = {}
    for p in sorted(purchases, key=lambda p: p["purchase_id"]):
        if p["sku"] is not None and p["omit_from_skus"] is not True and p["sku"] not in table:
            firsts.setdefault(p["sku"], p)
    for sku, p in firsts.items():
        table[sku] = {k: None for k in skus[0]}
        table[sku].update(sku=sku, asin=p["asin"], wm_id=p["wm_id"], wm_name=p["wm_name"], az_name=p["az_name"])
    sums = {}
    for p in purchases:
        if p["sku"] is None:
            continue
        e, s = sums.get(p["sku"], (0, 0))
        sums[p["sku"]] = (e + _n(p["bought"]) - _n(p["received"]) - _n(p["cancelled"]),
                          s + _n(p["received"]) - _n(p["packed"]) - _n(p["returned"]) - _n(p["lost"])
                          - _n(p["diff_channel"]))
    for sku, (e, s) in sums.items():
        if sku in table:
            table[sku]["enroute"], table[sku]["stock"] = max(0, e), max(0, s)
    active = [s for s in table.values() if s["discontinue"] is not True]
    asins = {s["asin"] for s in active if s["asin"] is not None}
    newest, best = _newest_prices(responses)
    fees = _newest_fees(fee_results)
    by_id = {c["wm_id"]: c for c in catalog}
    sizes = {d["dept_name"]: d["num_products"] for d in departments}
    products = {}
    for row in listings:
        p = dict(row)
        if p["asin"] in asins:
            _sync(p, by_id)
            _observe(p, newest, best, fees)
            _rank_and_net(p, sizes, department_map)
        products[p["asin"]] = p
    supply_rows = {}
    for seq, pos, sku, _, avail, processing in supply(responses):
        if sku not in supply_rows or (seq, pos) > supply_rows[sku][0]:
            supply_rows[sku] = ((seq, pos), avail, processing)
    active_skus = {s["sku"] for s in active}
    out = []
    for s in table.values():
        if s["sku"] in active_skus and s["sku"] in supply_rows:
            s["available"], s["processing"] = supply_rows[s["sku"]][1:]
        net = products[s["asin"]]["net"] if s["asin"] in products else None
        out.append((s["sku"], s["asin"], s["enroute"], s["stock"], s["available"], s["processing"], net))
    return out


def _shortlisted(products, brands, reviewed):
    out = {}
    for a, p in products.items():
        brand = None if p["az_brand"] is None else p["az_brand"].strip().lower()
        if (p["wm_instock"] is True and p["free_ship"] is True and p["net"] is not None and p["net"] > 0
                and p["salesrank"] is not None and p["salesrank"] <= 0.1
                and (brand is None or brand not in brands) and a not in reviewed):
            out[a] = p
    return out


def rechecked_shortlist(responses, fee_results, fee_landings, catalog, listings, departments, brands, manual,
                        department_map, start):
    """The shortlist recheck restated, for replies fetched at or after ``start``."""
    by_id = {c["wm_id"]: c for c in catalog}
    sizes = {d["dept_name"]: d["num_products"] for d in departments}
    brand_set = {b["brand"].strip().lower() for b in brands}
    reviewed = {m["asin"] for m in manual}
    products = {}
    for row in listings:
        p = dict(row)
        _sync(p, by_id)
        _rank_and_net(p, sizes, department_map)
        products[p["asin"]] = p
    first = _shortlisted(products, brand_set, reviewed)
    recent = [r for r in responses if r["fetched_at"] >= start]
    newest, best = _newest_prices(recent)
    landed = {r["seq"] for r in fee_landings if r["fetched_at"] >= start}
    fees = _newest_fees([r for r in fee_results if r["seq"] in landed])
    for a, p in products.items():
        if a not in first:
            continue
        _observe(p, newest, best, fees)
        p["my_price"] = selling_price(p["comp_price"], p["lowest_fba"], p["lowest_merch"], p["my_price"])
        terms = (p["my_price"], p["wm_price"], p["fees_est"])
        p["net"] = None if any(t is None for t in terms) or p["fees_est"] == Decimal("-1.00") \
            else terms[0] - terms[1] - terms[2]
    final = _shortlisted(products, brand_set, reviewed)
    return [(a, p["wm_id"], p["az_name"], p["my_price"], p["wm_price"], p["fees_est"], p["net"], p["dept"],
             p["salesrank"]) for a, p in final.items()]


def crawled_catalog(responses, catalog, taxonomy, with_lookups=False):
    """Search items upsert the catalog (newest (seq, pos) wins; path only from
    category pages), then duplicate UPCs are flagged over the whole catalog."""
    paths = {t["full_id"]: None if None in (t["dept_name"], t["cat_name"], t["subcat_name"])
             else f"{t['dept_name']}/{t['cat_name']}/{t['subcat_name']}" for t in taxonomy}
    items = []
    for row in search_json(responses):
        seq, pos, wm_id, name, price, upc, model, brand, stock, online, ship, clear, fetched, key = row
        items.append((seq, pos, wm_id, dict(name=name, price=price, upc=upc, model=model, brand=brand,
                                            in_stock=stock, avail_online=online, free_ship=ship, clearance=clear,
                                            fetched=fetched), key))
    for r in distinct([r for r in responses if r["kind"] == "search_xml"]):
        root = parse_xml(r["payload"]) if r["payload"] is not None else None
        if root is None:
            continue
        for pos, it in enumerate(root.findall("items/item"), 1):
            f = {c.tag: c.text for c in it}
            upc = f.get("upc")
            if upc is None or not UPC.fullmatch(upc):
                continue
            items.append((r["seq"], pos, as_int(f.get("itemId")), dict(
                name=f.get("name"), price=money(f.get("salePrice")), upc=upc.zfill(12), model=f.get("modelNumber"),
                brand=f.get("brandName"), in_stock=f.get("stock"), avail_online=json_bool(f.get("availableOnline")),
                free_ship=f.get("freeShippingOver35Dollars"), clearance=json_bool(f.get("clearance")),
                fetched=r["fetched_at"]), r["request_key"]))
    if with_lookups:
        for row in lookups(responses):
            cols = ("name", "price", "upc", "model", "brand", "in_stock", "avail_online", "free_ship", "clearance",
                    "fetched")
            items.append((row[0], row[1], row[2], dict(zip(cols, row[3:13])), None))
    latest = {}
    for seq, pos, wm_id, fields, key in items:
        if wm_id is not None and (wm_id not in latest or (seq, pos) > latest[wm_id][0]):
            latest[wm_id] = ((seq, pos), fields, key)
    table = {c["wm_id"]: dict(c) for c in catalog}
    for wm_id, (_, fields, key) in latest.items():
        row = table.setdefault(wm_id, {k: None for k in catalog[0]})
        row["wm_id"] = wm_id
        row.update(fields)
        if key is not None:
            row["path"] = paths.get(key)
    counts = {}
    for row in table.values():
        if row["upc"] is not None:
            counts[row["upc"]] = counts.get(row["upc"], 0) + 1
    for row in table.values():
        row["dup"] = row["upc"] is not None and counts[row["upc"]] > 1
    cols = ("wm_id", "fetched", "name", "price", "upc", "model", "brand", "in_stock", "avail_online", "free_ship",
            "clearance", "path", "dup", "last_matched")
    return [tuple(row[c] for c in cols) for row in table.values()]


def typed_date(text, forms=("M/d/yyyy", "yyyy-MM-dd", "M/d/yy")):
    import datetime as dt
    if text is None:
        return None
    text = text.strip()
    for form in forms:
        if form == "M/d/yyyy" and re.fullmatch(r"[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}", text):
            m, d, y = (int(x) for x in text.split("/"))
        elif form == "M/d/yy" and re.fullmatch(r"[0-9]{1,2}/[0-9]{1,2}/[0-9]{2}", text):
            m, d, y = (int(x) for x in text.split("/"))
            y += 2000
        elif form == "yyyy-MM-dd" and re.fullmatch(r"[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}", text):
            y, m, d = (int(x) for x in text.split("-"))
        else:
            continue
        try:
            return dt.date(y, m, d)
        except ValueError:
            return None
    return None


def expiry_lots(edits, purchases):
    """Typed expiry text stored per purchase; the last readable edit wins."""
    stored = {p["purchase_id"]: p["expire"] for p in purchases}
    for e in sorted((e for e in edits if e["sheet"] == "expiry"), key=lambda e: e["edit_id"]):
        text = e["expire_text"]
        if text is None or text.strip() == "":
            lots = []
        else:
            lots = []
            for piece in re.split(r"\s*[,;]\s*", text.strip()):
                parts = re.split(r"\s*:\s*", piece)
                day = typed_date(parts[0]) if len(parts) == 2 else None
                qty = parts[1].strip() if len(parts) == 2 else ""
                if day is None or not re.fullmatch(r"[0-9]+", qty):
                    lots = None
                    break
                lots.append({"expires": day, "qty": int(qty)})
        if lots is not None and e["purchase_id"] in stored:
            stored[e["purchase_id"]] = lots
    return [(k, v) for k, v in stored.items()]


def sheet_int(text):
    if text is None:
        return None
    t = text.strip()
    return int(t) if re.fullmatch(r"[+-]?[0-9]+", t) else None


def packing(edits, purchases, skus):
    rows = sorted((e for e in edits if e["sheet"] == "packing"), key=lambda e: e["edit_id"])

    def blank(v):
        return None if v is None or v.strip() == "" else v

    out = []
    for p in purchases:
        mine = [e for e in rows if e["purchase_id"] == p["purchase_id"]]
        packed, labeled, lost, day, notes = p["packed"], p["labeled"], p["lost"], p["pack_date"], p["notes"]
        if mine:
            packed = _n(packed) + sum(_n(sheet_int(blank(e["packing"]))) for e in mine)
            last = mine[-1]
            labeled, lost = sheet_int(blank(last["labeled"])), sheet_int(blank(last["lost"]))
            day, notes = typed_date(blank(last["pack_date"]), ("M/d/yyyy", "yyyy-MM-dd", "M/d/yy")), blank(last["notes"])
        out.append(("purchase", p["purchase_id"], packed, labeled, lost, day, notes, None))
    flags = {"TRUE": True, "true": True, "1": True, "FALSE": False, "false": False, "0": False}
    for s in skus:
        mine = [e for e in rows if e["sku"] == s["sku"]]
        value = flags.get(blank(mine[-1]["non_joliet"])) if mine else s["non_joliet"]
        out.append(("sku", s["sku"], None, None, None, None, None, value))
    return out


def tsv_rows(responses):
    out = []
    for r in distinct([r for r in responses if r["kind"] == "report_tsv" and r["payload"] is not None]):
        lines = r["payload"].replace("\r\n", "\n").split("\n")
        header = [h.strip().replace("-", "_") for h in lines[0].split("\t")]
        body = [line for line in lines[1:] if line != ""]
        for n, line in enumerate(body, 1):
            cells = dict(zip(header, line.split("\t")))
            out.append((r["seq"], n, cells.get("sku"), cells.get("fnsku"), cells.get("asin"),
                        cells.get("product_name"), cells.get("condition"), money(cells.get("your_price")),
                        as_int(cells.get("afn_fulfillable_quantity")), as_int(cells.get("afn_inbound_shipped_quantity"))))
    return out


def report_metadata(responses):
    best = {}
    for r in distinct([r for r in responses if r["kind"] in ("report_list_xml", "report_xml")]):
        root = parse_xml(r["payload"]) if r["payload"] is not None else None
        if root is None:
            continue
        if r["kind"] == "report_list_xml":
            entries = root.findall("GetReportRequestListResult/ReportRequestInfo")
            rows = [("request", e.findtext("ReportRequestId"), e.findtext("ReportProcessingStatus"),
                     e.findtext("GeneratedReportId"), None) for e in entries]
        else:
            entries = root.findall("GetReportListResult/ReportInfo")
            rows = [("report", e.findtext("ReportRequestId"), None, None, e.findtext("ReportId")) for e in entries]
        for i, row in enumerate(rows):
            key = (row[0], row[1])
            if row[1] is not None and (key not in best or (r["seq"], i) > best[key][0]):
                best[key] = ((r["seq"], i), row)
    return [row for _, row in best.values()]


def resolved_reports(responses):
    meta = report_metadata(responses)
    req = {m[1]: m for m in meta if m[0] == "request"}
    rep = {m[1]: m for m in meta if m[0] == "report"}
    out = []
    for rid in set(req) | set(rep):
        status = req[rid][2] if rid in req else None
        gen = req[rid][3] if rid in req else None
        report = rep[rid][4] if rid in rep else None
        out.append((rid, status, gen if status == "_DONE_" else report))
    return out


def price_and_match_ranks(responses):
    out = []
    for r in distinct([r for r in responses if r["kind"] == "match_xml"]):
        root = parse_xml(r["payload"]) if r["payload"] is not None else None
        if root is None:
            continue
        for rpos, res in enumerate(root.findall("GetMatchingProductForIdResult"), 1):
            if res.find("Error") is not None:
                continue
            for ppos, p in enumerate(res.findall("Products/Product"), 1):
                out.append(tuple([r["seq"], "match_xml", rpos, ppos] + rank_slots(p)))
    for r in distinct([r for r in responses if r["kind"] == "price_xml"]):
        root = parse_xml(r["payload"]) if r["payload"] is not None else None
        if root is None:
            continue
        for rpos, res in enumerate(root.findall("GetCompetitivePricingForASINResult"), 1):
            out.append(tuple([r["seq"], "price_xml", rpos, 1] + rank_slots(res.find("Product"))))
    return out


def refreshed_taxonomy(responses, taxonomy, as_of_date):
    trees = [r for r in responses if r["kind"] == "taxonomy_xml"]
    snap = max(trees, key=lambda r: r["seq"])["request_id"] if trees else None
    leaves = {leaf[0]: leaf for leaf in taxonomy_leaves(responses)}
    table = {t["full_id"]: dict(t) for t in taxonomy}
    for fid, leaf in leaves.items():
        row = table.get(fid)
        if row is None:
            row = {k: None for k in taxonomy[0]}
            row.update(full_id=fid, dept_id=leaf[1], cat_id=leaf[3], subcat_id=leaf[5], birthdate=as_of_date)
            table[fid] = row
        row.update(dept_name=leaf[2], cat_name=leaf[4], subcat_name=leaf[6], update_uuid=snap)
    for row in table.values():
        if snap is not None:
            row["active"] = row["update_uuid"] == snap
    return [tuple(row[k] for k in taxonomy[0]) for row in table.values()]


def rekeyed(listings, freshness, manual, purchases, skus):
    asins = {row["asin"] for row in listings}
    olds = {}
    for row in listings:
        parent = row["var_parent"]
        if parent is not None and parent not in asins:
            olds[parent] = min(olds.get(parent, row["asin"]), row["asin"])
    moves = {old: new for new, old in olds.items()}
    out = []
    for name, table, key in (("listings", listings, "asin"), ("freshness", freshness, "asin"),
                             ("manual_review", manual, "asin"), ("purchases", purchases, "purchase_id")):
        present = {row["asin"] for row in table}
        for row in table:
            new = moves.get(row["asin"])
            if new is not None and new not in present:
                out.append((name, row[key], new, None))
    for row in skus:
        new = moves.get(row["asin"])
        if new is not None:
            note = f"asin changed from {row['asin']} to {new}"
            out.append(("skus", row["sku"], new, note if row["notes"] is None else f"{row['notes']}. {note}"))
    return out


def candidates(responses, catalog):
    return [v for _, v in newest_candidates(responses, catalog)]


def newest_candidates(responses, catalog):
    """Ambiguous UPC results keyed by source id text (``None`` when absent) and ASIN; last row wins."""
    by_upc = {}
    for row in catalog:
        upc = row["upc"]
        if upc is not None and UPC.fullmatch(upc):
            by_upc.setdefault(upc.zfill(12), []).append(row)
    asked = {}
    for r in responses:
        if r["kind"] == "match_xml" and r["request_key"] == "UPC":
            asked.setdefault(r["seq"], set()).update(r["request_ids"] or [])
    best = {}
    for m in matches(responses):
        seq, rpos, ppos, rid, id_type, asin = m[:6]
        if id_type != "UPC" or m[9] <= 1:
            continue
        item = min(by_upc[rid], key=lambda x: x["wm_id"]) if rid in asked.get(seq, set()) and rid in by_upc else None
        uid = ("None" if item is None else str(item["wm_id"])) + (asin or "")
        if asin is None:
            continue
        if uid not in best or (seq, rpos, ppos) > best[uid][0]:
            best[uid] = ((seq, rpos, ppos), (uid, rid if item else None, item["wm_id"] if item else None, asin, seq))
    return list(best.values())


def reconciled(responses):
    out = set()
    for r in distinct([r for r in responses if r["kind"] == "lookup_json"]):
        try:
            doc = json.loads(r["payload"]) if r["payload"] is not None else None
        except ValueError:
            continue
        if not isinstance(doc, dict) or not isinstance(doc.get("items"), list):
            continue
        asked = set(r["request_ids"] or [])
        found = {str(as_int(it.get("itemId"))) for it in doc["items"] if as_int(it.get("itemId")) is not None}
        out |= {(r["seq"], i, "missing") for i in asked - found}
        out |= {(r["seq"], i, "extra") for i in found - asked}
    return list(out)


def _words(text):
    return {w.lower() for w in re.findall(r"[^\W_]+", text or "")}


def resolved_candidates(responses, catalog):
    """The best candidate per source item, by the words that its title shares with the item's name."""
    titles = {m[:3]: m[6] for m in matches(responses)}
    names = {c["wm_id"]: c["name"] for c in catalog}
    found = {}
    for place, (_, _, wm_id, asin, _) in newest_candidates(responses, catalog):
        if wm_id is not None:
            a, b = _words(titles[place]), _words(names[wm_id])
            found.setdefault(wm_id, []).append((-(len(a & b) / len(a | b)) if a | b else 0.0, asin, titles[place]))
    out = []
    for wm_id, rows in found.items():
        minus, asin, title = min(rows, key=lambda r: r[:2])
        out.append((wm_id, asin, title, -minus, len(rows)) if minus < 0 else (wm_id, None, None, 0.0, len(rows)))
    return out


def bought_lots(drafts, listings, skus, purchases):
    """The buying sheet's rows completed, and the en-route balance of their SKUs."""
    product, sku_row, by_item, shortest = {r["asin"]: r for r in listings}, {r["sku"]: r for r in skus}, {}, {}
    for r in listings:
        if r["wm_id"] is not None:
            by_item[r["wm_id"]] = min(by_item.get(r["wm_id"], r["asin"]), r["asin"])
    for r in skus:
        if r["asin"] is not None:
            shortest[r["asin"]] = min(shortest.get(r["asin"], (99, "")), (len(r["sku"]), r["sku"]))
    done = []
    for draft in drafts:
        d = dict(draft)
        if sum(v is not None for k, v in d.items() if k != "purchase_id") <= 2:
            if d["asin"] is None:
                d["asin"] = by_item.get(d["wm_id"]) if d["wm_id"] is not None else sku_row.get(d["sku"], {}).get("asin")
            if p := product.get(d["asin"]):
                d |= {c: p[c] for c in ("wm_id", "wm_name", "az_name") if p[c]}
                d["name"] = sku_row.get(d["sku"], {}).get("my_name") or p["az_name"] or d["name"]
        if d["asin"] in shortest:
            d["sku"] = shortest[d["asin"]][1]
        done.append(d)
    ids = [d["purchase_id"] for d in done]
    clash = len(set(ids)) < len(ids) or set(ids) & {p["purchase_id"] for p in purchases}
    on_the_way = {}
    for p in purchases + ([] if clash else done):
        n = [p.get(c) or 0 for c in ("bought", "received", "cancelled")]
        on_the_way[p["sku"]] = on_the_way.get(p["sku"], 0) + n[0] - n[1] - n[2]
    return [(*(d[c] for c in ("purchase_id", "asin", "wm_id", "sku", "name", "wm_name", "az_name", "bought", "notes")),
             None if d["sku"] is None else max(0, on_the_way[d["sku"]]) if d["sku"] in on_the_way else None) for d in done]


def sku_figures(skus, listings, responses, as_of=dt.datetime(2024, 6, 1)):
    """Profit per unit, falls in supply over 30 days and competing offers per SKU."""
    net = {}
    for p in listings:
        terms = (p["my_price"], p["wm_price"], p["fees_est"])
        net[p["asin"]] = None if any(t is None for t in terms) or p["fees_est"] == Decimal("-1.00") else terms[0] - terms[1] - terms[2]
    readings, counts = {}, {}
    for r in distinct([r for r in responses if r["kind"] == "supply_xml" and r["payload"] is not None]):
        root = parse_xml(r["payload"])
        for pos, m in enumerate([] if root is None else root.findall("ListInventorySupplyResult/InventorySupplyList/member")):
            if m.findtext("SellerSKU") is not None and as_int(m.findtext("TotalSupplyQuantity")) is not None:
                readings.setdefault(m.findtext("SellerSKU"), []).append((r["fetched_at"], r["seq"], pos, as_int(m.findtext("TotalSupplyQuantity"))))
    for seq, result, offer, asin, *_ in offers(responses):
        place, n = counts.get(asin, ((-1, -1), 0))
        if (seq, result) >= place:
            counts[asin] = ((seq, result), (n if (seq, result) == place else 0) + (offer is not None))
    out = []
    for s in skus:
        rows = sorted(readings.get(s["sku"], []))
        falls = [max(0, a[3] - b[3]) for a, b in zip(rows, rows[1:]) if as_of - dt.timedelta(days=30) < b[0] <= as_of]
        out.append((s["sku"], s["asin"], net.get(s["asin"]), sum(falls) if falls else None, counts[s["asin"]][1] if s["asin"] in counts else None))
    return out
