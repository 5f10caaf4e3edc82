-- One goods-group code per own line: lowest non-blank product-level code, else lowest group-level code.
with docs as (
    select doc_id, 'backoffice' as source from bo_headers
    union all select doc_id, 'pos' from pos_register),
lines as (
    select l.doc_id, l.line_no, l.product_id
    from doc_lines l join docs d on l.doc_id = d.doc_id and l.source = d.source),
pc as (
    select product_id, min(code) as code from gtu_rules
    where product_id is not null and trim(coalesce(code, '')) <> '' group by product_id),
gc as (
    select p.product_id, min(r.code) as code
    from products p join gtu_rules r on r.group_id = p.group_id
    where trim(coalesce(r.code, '')) <> '' and r.rule_id not in (
        select rule_id from gtu_rules x where x.product_id = p.product_id)
    group by p.product_id)
select l.doc_id, l.line_no, coalesce(pc.code, gc.code) as gtu
from lines l left join pc on pc.product_id = l.product_id left join gc on gc.product_id = l.product_id
