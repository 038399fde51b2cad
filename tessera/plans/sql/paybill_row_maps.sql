-- One row per natural key: basic and detail fields of the winner as maps.
SELECT row_key,
       MAP {'account_detail_id': account_detail_id, 'member_id': member_id, 'detail_create_date': detail_create_date,
            'balance_type': balance_type, 'detail_amount': detail_amount, 'out_trade_no': out_trade_no,
            'trade_no': trade_no, 'source_id': source_id, 'trade_desc': trade_desc, 'detail_desc': detail_desc,
            'accountreqcode': accountreqcode, 'trade_type': trade_type} AS b,
       map_from_entries(list_zip(
         ['customer_id', 'new_account_no', 'account_no', 'account_name', 'account_balance', 'detail_modify_date',
          'currency', 'biz_trade_no', 'original_trade_no', 'trade_sub_type', 'pay_type', 'trade_date',
          'account_merchan_no', 'merchant_no', 'system_source', 'created_date', 'modified_date', 'trade_code',
          'trade_code_name', 'evidence_no', 'remark', 'batch_no', 'category_code', 'relation_account_no',
          'exes_type', 'bussiness_type', 'original_out_trade_no', 'card_holder_name', 'card_no', 'ext_encrypt',
          'evidence_ext', 'bill_date', 'ext_min', 'ext_mid', 'ext_max', 'order_seq_no'],
         [customer_id, new_account_no, account_no, account_name, account_balance, detail_modify_date,
          currency, biz_trade_no, original_trade_no, trade_sub_type, pay_type, trade_date,
          account_merchan_no, merchant_no, system_source, created_date, modified_date, trade_code,
          trade_code_name, evidence_no, remark, batch_no, category_code, relation_account_no,
          exes_type, bussiness_type, original_out_trade_no, card_holder_name, card_no, ext_encrypt,
          evidence_ext, bill_date, ext_min, ext_mid, ext_max, order_seq_no])) AS d
FROM text
