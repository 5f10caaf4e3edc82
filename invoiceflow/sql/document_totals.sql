-- Totals per document, origin and basis across rates, summed from the rounded groups.
with docs as (
    select doc_id, 'backoffice' as source from bo_headers
    union all select doc_id, 'pos' from pos_register),
own as (
    select l.* from doc_lines l join docs d on l.doc_id = d.doc_id and l.source = d.source),
links as (
    select distinct h.doc_id, h.a.advance_id as advance_id
    from (select doc_id, doc_type, unnest(advances) as a from bo_headers) h
    where h.doc_type = 'invoice' and h.a.advance_id in (select doc_id from bo_headers)),
signed as (
    select doc_id, source, doc_id as origin_doc_id, is_net, vat_id, vat_rate, vat_symbol, net, gross from own
    union all
    select k.doc_id, 'backoffice', k.advance_id, o.is_net, o.vat_id, o.vat_rate, o.vat_symbol, -o.net, -o.gross
    from links k join own o on o.doc_id = k.advance_id and o.source = 'backoffice'),
base as (
    select doc_id, source, origin_doc_id, is_net, vat_id, count(*)::bigint as line_count,
           sum(case when is_net then net else gross end)::decimal(19,2) as base,
           max(vat_rate) as vat_rate, max(vat_symbol) as vat_symbol
    from signed group by doc_id, source, origin_doc_id, is_net, vat_id),
cents as (
    select *, (base * 100)::hugeint * (vat_rate * 100)::hugeint as num,
           case when is_net then 10000::hugeint else (10000 + vat_rate * 100)::hugeint end as den
    from base),
v as (
    select *, case when vat_rate is null then null
                   when vat_rate = -1 then 0::decimal(19,2)
                   else ((sign(num) * ((2 * abs(num) + den) // (2 * den)))::decimal(38,0) * 0.01)::decimal(19,2)
              end as vat
    from cents),
summary as (select doc_id, source, origin_doc_id, is_net, vat_id, vat_rate, vat_symbol, line_count,
       case when is_net then base else (base - vat)::decimal(19,2) end as net,
       vat,
       case when is_net then (base + vat)::decimal(19,2) else base end as gross
from v)
select doc_id, source, origin_doc_id, is_net, sum(line_count)::bigint as line_count,
       sum(net)::decimal(19,2) as net, sum(vat)::decimal(19,2) as vat, sum(gross)::decimal(19,2) as gross
from summary group by doc_id, source, origin_doc_id, is_net
