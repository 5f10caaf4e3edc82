-- Own lines plus the negated lines of every advance a back-office invoice settles.
with docs as (
    select doc_id, 'backoffice' as source from bo_headers
    union all select doc_id, 'pos' from pos_register),
own as (select l.* from doc_lines l join docs d on l.doc_id = d.doc_id and l.source = d.source),
links as (
    select distinct h.doc_id, h.a.advance_id as advance_id
    from (select doc_id, doc_type, unnest(advances) as a from bo_headers) h
    where h.doc_type = 'invoice' and h.a.advance_id in (select doc_id from bo_headers))
select doc_id, source, doc_id as origin_doc_id, line_no as origin_line_no, line_no, position, product_id, vat_id,
       vat_rate, vat_symbol, is_net, quantity, net, gross, vat, note
from own
union all
select k.doc_id, 'backoffice', k.advance_id, o.line_no, -1, o.position, o.product_id, o.vat_id, o.vat_rate,
       o.vat_symbol, o.is_net, -o.quantity, -o.net, -o.gross, -o.vat, left(o.note, 50)
from links k join own o on o.doc_id = k.advance_id and o.source = 'backoffice'
