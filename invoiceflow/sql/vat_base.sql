-- Signed lines (own lines plus negated lines of settled advances) summed per document, origin, basis and rate id.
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
    from links k join own o on o.doc_id = k.advance_id and o.source = 'backoffice')
select doc_id, source, origin_doc_id, is_net, vat_id, count(*)::bigint as line_count,
       sum(case when is_net then net else gross end)::decimal(19,2) as base,
       max(vat_rate) as vat_rate, max(vat_symbol) as vat_symbol
from signed
group by doc_id, source, origin_doc_id, is_net, vat_id
