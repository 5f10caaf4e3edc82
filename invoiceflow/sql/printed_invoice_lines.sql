-- Printed lines per version; back-office corrections printed as their before/after pairs.
with docs as (
    select doc_id, 'backoffice' as source, is_advance, doc_type = 'correction' as is_corr from bo_headers
    union all select doc_id, 'pos', false, false from pos_register),
own as (select l.*, d.is_corr from doc_lines l join docs d on l.doc_id = d.doc_id and l.source = d.source),
plain as (select doc_id, line_no, product_id, name, unit, quantity, vat_rate, is_net, net_price, gross_price,
                 net, gross, pkwiu, note from own where not (source = 'backoffice' and is_corr)),
corr as (select *, case when quantity < 0 then 'before' else 'after' end as role
         from own where source = 'backoffice' and is_corr),
added as (
    select doc_id, position, null::int as line_no, product_id, name, unit, 0::decimal(19,5) as quantity, vat_rate, is_net,
           net_price, gross_price, 0::decimal(19,2) as net, 0::decimal(19,2) as gross, pkwiu, note, 'before' as role
    from (select *, row_number() over (partition by doc_id, position order by line_no) as rn,
                 bool_or(role = 'before') over (partition by doc_id, position) as has_before from corr)
    where rn = 1 and not has_before),
pairs as (
    select doc_id, position, line_no, product_id, name, unit, quantity, vat_rate, is_net, net_price, gross_price,
           net, gross, pkwiu, note, role from corr
    union all select * from added),
paired as (
    select doc_id, row_number() over (partition by doc_id order by position, role = 'after', line_no nulls first)::int as line_no,
           product_id, name, unit, quantity, vat_rate, is_net, net_price, gross_price, net, gross, pkwiu, note
    from pairs),
lines as (select * from plain union all select * from paired),
pc as (
    select product_id, min(code) as code from gtu_rules
    where product_id is not null and trim(coalesce(code, '')) <> '' group by product_id),
gc as (
    select p.product_id, min(r.code) as code
    from products p join gtu_rules r on r.group_id = p.group_id
    where trim(coalesce(r.code, '')) <> '' and r.rule_id not in (
        select rule_id from gtu_rules x where x.product_id = p.product_id)
    group by p.product_id),
j as (
    select l.*, d.is_advance, coalesce(pc.code, gc.code) as gtu
    from lines l join docs d on d.doc_id = l.doc_id
    left join pc on pc.product_id = l.product_id left join gc on gc.product_id = l.product_id),
v as (select j.*, 2 as version from j union all select j.*, 1 from j where is_advance = false)
select doc_id, version, line_no, name, unit, abs(quantity) as quantity,
       case when is_net then net_price end as p_9a, case when not is_net then gross_price end as p_9b,
       case when is_net then net end as p_11, case when not is_net then gross end as p_11a,
       case when vat_rate = -1 then 'zw' else trunc(vat_rate)::bigint::varchar end as p_12,
       case when trim(coalesce(pkwiu, '')) <> '' then pkwiu end as pkwiu, gtu,
       case when version = 1 then nullif(note, '') end as note,
       case when version = 1 and name is not null then 7 end as p_12_procedura,
       case when version = 2 then product_id end as product_id
from v
