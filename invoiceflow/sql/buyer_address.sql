-- Buyer address per document: v1 from the recipient when set, v2 from the buyer.
with d as (
    select doc_id, buyer_id, recipient_id from bo_headers
    union all select doc_id, buyer_id, recipient_id from pos_register),
v1 as (
    select d.doc_id, p.* from d join parties p
      on p.party_id = case when trim(coalesce(d.recipient_id, '')) <> '' then d.recipient_id else d.buyer_id end),
v2 as (select d.doc_id, p.* from d join parties p on p.party_id = d.buyer_id)
select doc_id, 1 as version, coalesce(country_code, 'PL') as country_code, street,
       case when trim(coalesce(house_no, '')) = '' then '0' else house_no end as house_no,
       case when trim(coalesce(city, '')) <> '' then city else post_office end as city,
       case when trim(coalesce(case when trim(coalesce(city, '')) <> '' then city else post_office end, '')) <> ''
            then postcode end as postcode,
       null::varchar as address_1, null::varchar as address_2
from v1
union all
select doc_id, 2, coalesce(country_code, 'PL'), null, null, null, null,
       nullif(concat_ws(' ', case when trim(coalesce(name1, '')) <> '' then name1 end,
                             case when trim(coalesce(name2, '')) <> '' then name2 end), ''),
       case when trim(coalesce(postcode, '')) = '' and trim(coalesce(city, '')) = ''
            then case when trim(coalesce(post_office, '')) <> '' then post_office end
            else nullif(concat_ws(' ',
                 case when trim(coalesce(postcode, '')) <> '' then postcode end,
                 case when trim(coalesce(city, '')) <> '' then city end,
                 case when trim(coalesce(street, '')) <> '' then street end,
                 case when trim(coalesce(flat_no, '')) <> '' then coalesce(house_no, '') || '/' || flat_no
                      when trim(coalesce(house_no, '')) <> '' then house_no end), '') end
from v2
