-- Every rule matching each own line by product or by the product's group (product level wins).
with docs as (
    select doc_id, 'backoffice' as source from bo_headers
    union all select doc_id, 'pos' from pos_register),
lines as (
    select l.doc_id, l.line_no, l.product_id
    from doc_lines l join docs d on l.doc_id = d.doc_id and l.source = d.source),
m as (
    select l.doc_id, l.line_no, l.product_id, r.rule_id,
           case when r.product_id = l.product_id then 'product' else 'group' end as level, r.code
    from lines l
    left join products p on p.product_id = l.product_id
    join gtu_rules r on r.product_id = l.product_id or r.group_id = p.group_id)
select * from m
union all
select l.doc_id, l.line_no, l.product_id, null, null, null
from lines l where not exists (select 1 from m where m.doc_id = l.doc_id and m.line_no = l.line_no)
